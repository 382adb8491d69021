"""Input and states that must be refused or set aside. The payloads are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverline.functions import decode_event, json_shape
from silverline.plans.incremental import merge_new_events
from silverline.sinks.compaction import current_version
from silverline.sources.configs import parse_config
from silverline.streaming.bronze import StreamTarget, UnpairedSink

GOOD = '{"event_id": "e", "user_id": 1}'
SHAPES = {
    GOOD: "object", f"  {GOOD}\n": "object", '{"event_id": "e", "event_id": "e"}': "object",
    f"{GOOD} tail": "not_json", f"{GOOD}{GOOD}": "not_json", f"{GOOD},{GOOD}": "not_json",
    f"{GOOD}],[{GOOD}": "not_json", "{'event_id': 'e'}": "not_json", '{"event_id": "e", "user_id": NaN}': "not_json",
    '{"event_id": "a\tb"}': "not_json", '"' + "x" * 200_000 + '"': "not_object", "[1, 2]": "not_object", "null": "not_object",
}


def test_one_rule_says_what_an_object_is(spark):
    table = spark.createDataFrame([(text,) for text in SHAPES], "text string")
    rows = table.select("text", json_shape(F.col("text")).alias("shape"),
                        decode_event(F.col("text"))["event_id"].alias("event_id")).collect()
    assert {row["text"]: row["shape"] for row in rows} == SHAPES
    assert {row["text"] for row in rows if row["event_id"]} == {text for text, shape in SHAPES.items() if shape == "object"}


def test_impossible_date_makes_only_its_config_invalid():
    assert parse_config("a.yaml", "domain: d\nsince: 2025-02-30")["status"] == "invalid"


def test_merge_into_a_streamed_table_is_refused(spark, scratch_dir):
    spark.range(1).write.parquet(f"{scratch_dir}/silver/_spark_metadata")
    with pytest.raises(ValueError, match="written by a stream"):
        merge_new_events(spark, f"{scratch_dir}/silver", spark.range(1))


def test_lost_checkpoint_of_a_streamed_aggregate_is_refused(spark, scratch_dir):
    spark.range(1).write.parquet(f"{scratch_dir}/gold/batch_id=0")
    with pytest.raises(UnpairedSink):
        StreamTarget(f"{scratch_dir}/gold", f"{scratch_dir}/checkpoint").check_pairing(spark)


def test_versions_are_ordered_as_numbers(spark, scratch_dir):
    for version in ("v-9999", "v-10000"):
        spark.range(1).write.parquet(f"{scratch_dir}/table/_versions/{version}")
    assert current_version(spark, f"{scratch_dir}/table") == "v-10000"
