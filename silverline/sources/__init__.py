"""Readers: source databases, lake layers, topics and config folders."""

from silverline.sources.database import JdbcDatabase, ParquetDatabase, SourceDatabase, slice_predicates
from silverline.sources.layers import LayerMissing, read_landed, read_layer
from silverline.sources.topic import KAFKA_RECORD_DDL, KafkaTopic, RetainedTopic

__all__ = [
    "JdbcDatabase",
    "KAFKA_RECORD_DDL",
    "KafkaTopic",
    "LayerMissing",
    "ParquetDatabase",
    "RetainedTopic",
    "SourceDatabase",
    "read_landed",
    "read_layer",
    "slice_predicates",
]
