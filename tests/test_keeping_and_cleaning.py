"""Expiring events, refreshes published as a whole, cleaning by config and undeclared fields.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from silverline import fs
from silverline.functions.json import EVENT_SCHEMA_DDL, fields_as_text
from silverline.layout import Lake, join_path
from silverline.operators import deduplicate
from silverline.plans import orders, tables
from silverline.plans.cleaning import clean_configured
from silverline.plans.events import clean_events, decode_records, product_engagement
from silverline.plans.publication import PublishedTables, RefreshFailed, refresh_published
from silverline.plans.retention import COUNTS, ExpiringEvents
from silverline.sources.configs import parse_config
from silverline.sources.layers import LayerMissing, read_landed, read_layer
from silverline.sources.topic import RetainedTopic
from silverline.streaming.bronze import StreamTarget, land_events, run_to_end

DAY = dt.date(2025, 4, 1)


def _rows(df) -> Counter:
    return Counter(map(str, df.collect()))


def _event(event_id, product_id, action, time) -> str:
    return json.dumps({"event_id": event_id, "user_id": 1, "product_id": product_id, "action": action, "timestamp": time})


FIRST = [_event("a", 1, "view_item", "2025-03-01T10:00:00"), _event("b", 1, "checkout", "2025-03-31T23:59:59"),
         _event("c", 1, "view_item", "2025-04-01T00:00:00"), _event("d", None, "view_item", "2025-01-01T00:00:00"),
         _event("e", 2, "add_to_cart", None), _event(None, 3, "view_item", "2025-02-01T00:00:00"), "not json",
         _event("a", 1, "view_item", "2025-03-01T10:00:00"), _event("x", 4, "other", "2025-01-01T00:00:00")]
# A redelivered copy of an expired event, a late event of an expired day, and a new one.
SECOND = [FIRST[0], _event("f", 1, "view_item", "2025-02-01T00:00:00"), _event("g", 2, "view_item", "2025-06-01T00:00:00")]


def test_expired_events_still_count(spark, scratch_dir, small_tables):
    lake, folder = Lake(f"{scratch_dir}/lake"), f"{scratch_dir}/topic"
    schema = tables.records(spark, small_tables).schema
    events = ExpiringEvents.in_lake(lake)

    def land(name: str, messages: list[str]) -> None:
        values = spark.createDataFrame([(message,) for message in messages], "value string")
        values.select(*(F.col("value").cast("binary") if field.name == "value" else F.lit(None).cast(field.dataType).alias(field.name)
                        for field in schema)).write.parquet(f"{folder}/arrival={name}")
        run_to_end(land_events(spark, RetainedTopic(folder), StreamTarget.in_lake(lake, "bronze", "events_stream"),
                               {"availableNow": True}))

    def all_time(messages: list[str]) -> Counter:
        values = spark.createDataFrame([(message,) for message in messages], "value string")
        return _rows(product_engagement(clean_events(decode_records(values))))

    def bronze_ids() -> list:
        return sorted(str(row["event_id"]) for row in read_landed(spark, events.log, EVENT_SCHEMA_DDL).collect())

    land("1", FIRST)
    events.refresh(spark)
    assert events.expire(spark, DAY) == 4
    # Of the null ids, the message without a time is the copy that silver keeps.
    assert bronze_ids() == ["None", "c", "e"]
    assert _rows(read_layer(spark, events.gold)) == all_time(FIRST)

    land("2", SECOND)
    assert events.expire(spark, DAY) == 0      # what has landed but isn't counted yet stays
    assert bronze_ids() == ["None", "c", "e", "f", "g"]
    events.refresh(spark)
    assert _rows(events.engagement(spark).drop("kept_events")) == all_time(FIRST + SECOND)
    assert events.expire(spark, DAY) == 1
    found = events.engagement(spark)
    assert _rows(found.select("product_id", *COUNTS)) == all_time(FIRST + SECOND)
    assert {row["product_id"]: row["kept_events"] for row in found.collect()} == {None: 1, 1: 1, 2: 2, 4: 0}
    before = bronze_ids(), _rows(found)
    assert events.expire(spark, DAY) == 0
    assert (bronze_ids(), _rows(events.engagement(spark))) == before == (["None", "c", "e", "g"], before[1])


def test_failed_refresh_changes_nothing_for_readers(spark, scratch_dir):
    lake = Lake(scratch_dir)
    rows = [(1, 1, 1, "2.5", "completed", dt.datetime(2025, 1, 1)), (2, 1, 1, "1", "failed", dt.datetime(2025, 1, 2))]
    bought = spark.createDataFrame(rows, "order_id long, user_id long, product_id long, amount string, status string, order_date timestamp_ntz")
    messages = spark.createDataFrame([(message,) for message in FIRST], "value string")
    names = [("silver", "orders"), ("gold", "daily_sales"), ("silver", "events"), ("gold", "product_engagement")]

    def contents() -> list[Counter]:
        published = PublishedTables.latest(spark, lake)
        return [_rows(published.read(spark, *name)) for name in names]

    with pytest.raises(LayerMissing):
        PublishedTables.latest(spark, lake).read(spark, "silver", "orders")
    bought.limit(1).write.parquet(f"{lake.bronze('orders')}/shop_orders.parquet")
    decode_records(messages).write.parquet(lake.bronze("events_stream"))
    refresh_published(spark, lake)
    before, runs = contents(), fs.list_names(spark, join_path(scratch_dir, "published"))
    bought.write.mode("overwrite").parquet(f"{lake.bronze('orders')}/shop_orders.parquet")
    with mock.patch.object(orders, "daily_sales", side_effect=OSError("made up")), pytest.raises(RefreshFailed):
        refresh_published(spark, lake)
    assert contents() == before and fs.list_names(spark, join_path(scratch_dir, "published")) == runs
    early_reader = PublishedTables.latest(spark, lake)
    refresh_published(spark, lake)
    assert [sum(table.values()) for table in contents()] == [2, 2, *(sum(table.values()) for table in before[2:])]
    assert early_reader.read(spark, "silver", "orders").count() == 1


def _config(*entries: str) -> str:
    return "domain: d\nsources:\n  - type: database\n    tables:\n" + "".join(f"      - {{{entry}}}\n" for entry in entries)


def test_tables_are_cleaned_as_configs_say(spark, scratch_dir):
    rows = [(1, "a", " 5 ", dt.datetime(2025, 1, 1, 23)), (1, "a", " 5 ", dt.datetime(2025, 1, 1, 23)), (1, "b", "7", None),
            (None, None, "3", None), (None, None, "4", None), (2, "a", "-1", None), (3, "a", "n/a", None)]
    bronze, silver = f"{scratch_dir}/bronze", f"{scratch_dir}/silver"
    some = spark.createDataFrame(rows, "id long, part string, size string, at timestamp_ntz")
    some.write.parquet(f"{bronze}/in/some.parquet")
    some.limit(0).write.parquet(f"{bronze}/none.parquet")
    for name in ("plain", "wrong", "twice"):
        some.write.parquet(f"{bronze}/{name}.parquet")
    configs = spark.createDataFrame([("a.yaml", _config(
        "table_name: some, destination_path: in/, clean: {positive: size, number: size, day: [at], key: [id, part]}",
        "table_name: none, clean: {key: id, positive: id}", "table_name: plain",
        "table_name: wrong, clean: {key: nothing}", "table_name: twice, clean: {key: id}")),
        ("b.yaml", _config("table_name: twice, clean: {key: part}"))], "file_name string, content string")
    found = Counter(tuple(row)[1:] for row in clean_configured(spark, configs, bronze, silver).collect())
    failed = (None, None, None, None, "failed")
    assert found == {("some", 7, 2, 2, 3, "ok"): 1, ("none", 0, 0, 0, 0, "ok"): 1, ("wrong", *failed): 1, ("twice", *failed): 2}
    cleaned = read_layer(spark, f"{silver}/in/some.parquet")
    assert cleaned.where("_processed_at is null").isEmpty()
    assert _rows(cleaned.drop("_processed_at")) == _rows(
        deduplicate(some, ["id", "part"]).selectExpr("id", "part", "try_cast(trim(size) as double) size", "cast(at as date) at").where("size > 0"))


def test_unknown_cleaning_rule_makes_a_config_invalid():
    assert parse_config("a.yaml", _config("table_name: t, clean: {keys: id}"))["status"] == "invalid"
    assert parse_config("a.yaml", _config("table_name: t, clean: [id]"))["status"] == "invalid"


def test_undeclared_fields_keep_their_values(spark):
    texts = {
        '{"n": 1.50, "e": -1E+5, "long": 123456789012345678901234567890, "yes": true, "no": null}':
            {"n": "1.50", "e": "-1E+5", "long": "123456789012345678901234567890", "yes": "true", "no": None},
        r'{"s": "a \"1\" \\", "1": "é 2", "user_id": 7, "User_id": 8, "t": "[1.0", "": ""}':
            {"s": 'a "1" \\', "1": "é 2", "User_id": "8", "t": "[1.0", "": ""},
        '{"o": {"a": [1, "2"]}, "twice": 1, "twice": 2}': {"o": '{"a":[1,"2"]}', "twice": "2"},
        json.dumps({"long": '"\\ 1 ' * 20_000, "many": [["x", 1]] * 20_000}):
            {"long": '"\\ 1 ' * 20_000, "many": json.dumps([["x", 1]] * 20_000, separators=(",", ":"))},
        "{}": {}, '{"user_id": 1}': {}, "[1]": None, "1": None, "{": None, '{"a": 1} 2': None, "": None}
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    for row in table.select("text", fields_as_text(F.col("text"), ["user_id"]).alias("fields")).collect():
        assert row["fields"] == texts[row["text"]], row["text"][:100]
