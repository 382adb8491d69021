"""Tables stored by day and by bucket. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from collections import defaultdict

import pytest

from silverline.plans.incremental import daily_sales_table, insert_new_events, touched_days, upsert_daily_sales
from silverline.plans.incremental import without_known_ids
from silverline.sinks.bucketed import BucketedTable
from silverline.sinks.daily import DailyTable

JAN = [dt.date(2025, 1, day) for day in range(1, 8)]
ORDER = "order_id long, order_date date, status string, amount double"
EVENT = "event_id string, user_id int, product_id int, action string, timestamp timestamp"


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def _sales(rows):
    sums = defaultdict(lambda: [0.0, 0])
    for number, day, status, amount in rows:
        sums[day, status][0] += amount
        sums[day, status][1] += number is not None
    return {key: tuple(value) for key, value in sums.items()}


def test_upsert_replaces_only_touched_days(spark, scratch_dir):
    draw = random.Random(5)
    before = [(n, draw.choice([*JAN, None]), draw.choice(["paid", "failed", None]), float(n)) for n in range(200)]
    # Of the touched days, one grows, one loses a status, one loses every order and one is new.
    grown, fewer, emptied, new = JAN[0], JAN[1], JAN[2], dt.date(2025, 2, 1)
    after = [row for row in before if row[1] != emptied and (row[1], row[2]) != (fewer, "paid")]
    after += [(900, grown, "paid", 5.0), (901, None, "new", 7.0), (None, new, "paid", 1.0)]
    silver, gold = (DailyTable(f"{scratch_dir}/{name}", "order_date") for name in ("silver", "gold"))
    silver.write(spark.createDataFrame(before, ORDER))
    days = touched_days(silver.read(spark))
    assert set(days) == {*JAN, None}
    upsert_daily_sales(spark, gold, silver, days)
    kept = _files(gold.path)
    silver.write(spark.createDataFrame(after, ORDER))
    upsert_daily_sales(spark, gold, silver, [grown, fewer, emptied, new, None])
    found = {(row[0], row[1]): (row[2], row[3]) for row in daily_sales_table(spark, gold).collect()}
    assert found == _sales(after)
    untouched = {name: time for name, time in kept.items() if any(f"={day}" in name for day in JAN[3:])}
    assert len(untouched) == 4 and untouched.items() <= _files(gold.path).items()


@pytest.mark.parametrize("days,folders", [(JAN[:2], 2), ([None], 1), ([], 0), ([JAN[0], None], 2)])
def test_only_the_named_days_are_read(spark, scratch_dir, days, folders):
    table = DailyTable(f"{scratch_dir}/orders", "order_date")
    table.write(spark.createDataFrame([(n, day, "paid", 1.0) for n, day in enumerate([*JAN, None])], ORDER))
    chosen = table.read(spark, days)
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert {row["order_date"] for row in chosen.collect()} == set(days)
    assert chosen.select("_metadata.file_path").distinct().count() == folders
    assert "PartitionFilters: []" not in plan


def _event(number, user):
    return number, user, 1, "view_item", dt.datetime(2025, 1, 1)


def test_merge_into_buckets_inserts_each_new_id_once(spark, scratch_dir):
    table = BucketedTable(f"events_{uuid.uuid4().hex[:8]}", scratch_dir, "event_id", 4)
    old = spark.createDataFrame([_event(f"e{n}", 1) for n in range(50)] + [_event(None, 1)], EVENT)
    new = spark.createDataFrame([_event(f"e{n}", 2) for n in range(40, 90)] * 2 + [_event(None, 2)], EVENT)
    assert insert_new_events(spark, table, old) == 51
    stored = _files(table.path)
    assert insert_new_events(spark, table, new) == 40
    assert stored.items() <= _files(table.path).items()
    spark.sql(f"DROP TABLE {table.name}")  # as in a session that has never opened the table
    assert insert_new_events(spark, table, new) == 0
    users = {row["event_id"]: row["user_id"] for row in table.read(spark).collect()}
    assert users == {None: 1} | {f"e{n}": 1 if n < 50 else 2 for n in range(90)}
    assert table.read(spark).count() == 91
    assert not BucketedTable(table.name, scratch_dir, "event_id", 8).exists(spark)


def test_merge_does_not_shuffle_the_history(spark, scratch_dir):
    table = BucketedTable(f"events_{uuid.uuid4().hex[:8]}", scratch_dir, "event_id", 4)
    batch = spark.createDataFrame([_event(f"e{n}", 1) for n in range(50)], EVENT)
    insert_new_events(spark, table, batch)
    fresh = without_known_ids(table.spread(batch.selectExpr("*", "null event_date", "null _processed_at")),
                              table.read(spark).hint("merge"))
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    history = plan[plan.rindex("+- Sort"):]
    assert "Bucketed: true" in history and "Exchange" not in history, plan
