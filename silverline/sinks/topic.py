"""Publishing rows onto a topic as unkeyed UTF-8 JSON messages, one per row.

Instants are written as ISO-8601 UTC with six fraction digits and nulls are omitted,
so decoding a message with the event schema gives back the row exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions import encode_json
from silverline.session import apply_lake_settings


def to_messages(df: DataFrame) -> DataFrame:
    """Rows -> (key, value): a null key and the row as one JSON object in UTF-8."""
    return df.select(F.lit(None).cast("binary").alias("key"), encode_json(*df.columns).alias("value"))


@dataclass(frozen=True)
class KafkaSink:
    brokers: str
    topic: str
    extra: dict[str, str] = field(default_factory=dict)

    def publish(self, df: DataFrame) -> None:
        (to_messages(df).write.format("kafka")
         .option("kafka.bootstrap.servers", self.brokers).option("topic", self.topic)
         .options(**self.extra).save())


@dataclass(frozen=True)
class TopicFolder:
    """Messages kept as Parquet (topic, key, value, timestamp) under ``path``."""

    path: str
    topic: str

    def publish(self, df: DataFrame) -> None:
        apply_lake_settings(df.sparkSession)
        messages = to_messages(df).select(F.lit(self.topic).alias("topic"), "key", "value",
                                          F.current_timestamp().alias("timestamp"))
        messages.write.mode("append").parquet(self.path)
