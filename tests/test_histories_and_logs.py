"""Histories, purges, rewritten logs, live joins and the reports built on them.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from silverline import fs
from silverline.functions.json import EVENT_SCHEMA_DDL
from silverline.layout import Lake
from silverline.operators import deduplicate
from silverline.plans import attribution, baskets, lake_jobs, tables
from silverline.plans.active_users import DailyUsers
from silverline.plans.events import decode_records
from silverline.plans.history import SnapshotHistory
from silverline.plans.ingest import ingest
from silverline.plans.refresh import refresh
from silverline.sources.database import ParquetDatabase
from silverline.sources.layers import read_landed
from silverline.sources.topic import RetainedTopic
from silverline.streaming.bronze import StreamTarget, land_events, run_to_end
from silverline.streaming.conversions import checkouts_with_views, stream_checkouts_with_views

NOW = {"availableNow": True}
DAY = dt.date(2025, 1, 1)


def _rows(df) -> Counter:
    return Counter(map(str, df.collect()))


def test_history_over_many_days_matches_brute_force(spark, scratch_dir):
    draw = random.Random(1)
    history = SnapshotHistory(f"{scratch_dir}/history", ("id",))
    schema = spark.createDataFrame([], "id long, name string, tags array<string>").schema
    expected: list[list] = []
    for number in range(5):
        day = DAY + dt.timedelta(days=number)
        shown = {i: (i, draw.choice(["a", "A", None]), ["x"]) for i in [None, *range(12)] if draw.random() < 0.8}
        for row in expected:
            if row[-1] is None and shown.get(row[0]) != tuple(row[:3]):
                row[-1] = day
        current = {row[0] for row in expected if row[-1] is None}
        expected += [[*row, day, None] for i, row in shown.items() if i not in current]
        snapshot = spark.createDataFrame(list(shown.values()), schema)
        if number == 3:  # a faulty snapshot, merged before the right one of the same day
            history.merge(snapshot.limit(2), day)
        history.merge(snapshot, day)
        history.merge(snapshot, day)
        assert Counter(map(str, map(tuple, history.read(spark, schema).collect()))) == Counter(map(str, map(tuple, expected)))
    with pytest.raises(ValueError, match="older"):
        history.merge(snapshot, DAY)


@pytest.fixture()
def streamed(spark, small_tables, scratch_dir):
    """A lake whose log has the earlier half of the records, and the arrival of the rest."""
    lake = Lake(scratch_dir)
    records = tables.records(spark, small_tables)
    half = records.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    folder = f"{scratch_dir}/topic"
    target = StreamTarget.in_lake(lake, "bronze", "events_stream")
    topic = RetainedTopic(folder, max_files_per_trigger=2)
    records.where(F.col("timestamp") < half).repartition(6).write.parquet(f"{folder}/arrival=1")
    run_to_end(land_events(spark, topic, target, NOW))

    def land_rest() -> None:
        records.where(F.col("timestamp") >= half).repartition(4).write.parquet(f"{folder}/arrival=2")
        run_to_end(land_events(spark, topic, target, NOW))

    return lake, target.sink, land_rest


def test_events_with_accounts_are_the_events(spark, small_tables):
    joined = lake_jobs.stream_events_with_accounts_job(spark, small_tables)
    assert _rows(joined.drop("email", "signup_date")) == _rows(decode_records(tables.records(spark, small_tables)))


@pytest.mark.parametrize("block", [3, baskets.BLOCK])
def test_bought_together_with_a_buyer_of_everything(spark, block):
    draw = random.Random(3)
    bought = [(0, product) for product in range(30)] + [(draw.randint(1, 25), draw.randint(0, 29)) for _ in range(150)]
    rows = [(user, product, "completed") for user, product in bought] + [(1, 1, "failed"), (None, 1, "completed"), (1, None, "completed"), (99, 99, "completed")]
    pairs = Counter((a, b) for user in range(26) for held in [{p for u, p in bought if u == user}] for a in held for b in held if a != b)
    buyers = Counter(product for _, product in set(bought))
    expected = set()
    for product in range(30):
        best = sorted(((-n, b) for (a, b), n in pairs.items() if a == product))[:4]
        expected |= {(product, rank, b, -n, -n / buyers[product]) for rank, (n, b) in enumerate(best, 1)}
    got = baskets.bought_together(spark.createDataFrame(rows, "user_id long, product_id long, status string"), 4, block)
    assert set(map(tuple, got.collect())) == expected


def test_last_view_with_ties_and_a_busy_user(spark):
    draw = random.Random(7)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def moment() -> dt.datetime:
        return start + dt.timedelta(hours=6 * draw.randint(0, 40))

    views = [("v", 0 if draw.random() < 0.7 else draw.randint(1, 9), draw.randint(1, 5), "view_item", moment()) for _ in range(150)]
    orders = [(n, 0 if draw.random() < 0.7 else draw.randint(1, 12), n % 3, "completed", moment().replace(tzinfo=None)) for n in range(150)]
    seen = attribution.last_view_before_order(
        spark.createDataFrame(orders * 2, "order_id long, user_id long, product_id long, status string, order_date timestamp_ntz"),
        spark.createDataFrame(views, EVENT_SCHEMA_DDL)).select("order_id", "viewed_product_id", F.unix_micros("viewed_at").alias("at"))
    expected = set()
    for order_id, user, _, _, placed in orders:
        earlier = [(at, -product) for _, viewer, product, _, at in views if viewer == user and at.replace(tzinfo=None) <= placed]
        at, product = max(earlier, default=(None, None))
        expected.add((order_id, product and -product, at and int((at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1e6)))
    assert set(map(tuple, seen.collect())) == expected and seen.count() == len(orders)


def test_rolling_users_are_close_and_only_new_events_are_read(spark, scratch_dir):
    users = DailyUsers(f"{scratch_dir}/users")
    start = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    days = spark.range(40_000).select(
        (F.col("id") % 17_000).cast("int").alias("user_id"),
        (F.lit(start) + F.make_interval(days=F.pmod(F.xxhash64("id"), F.lit(40)).cast("int"))).alias("timestamp"))
    parts = [days.where("user_id % 3 = 0"), days.where("user_id % 3 > 0")]
    for number, part in enumerate(parts):
        part.write.parquet(f"{scratch_dir}/part{number}")
        users.add(spark.read.parquet(f"{scratch_dir}/part{number}"))
        plan = users.read(spark)._jdf.queryExecution().toString()
        assert "part0" not in plan
    seen = {(row[0], row[1]) for row in days.select("user_id", F.to_date("timestamp")).distinct().collect()}
    report = users.report(spark).collect()
    assert len(report) == 40
    for row in report:
        day = row["event_date"]
        exact = len({user for user, at in seen if at == day})
        exact_period = len({user for user, at in seen if 0 <= (day - at).days < 28})
        assert row["active_users"] == pytest.approx(exact, rel=0.05)
        assert row["active_users_28d"] == pytest.approx(exact_period, rel=0.05)


def test_checkouts_find_views_across_arrivals_and_restarts(spark, tables_dir, scratch_dir):
    records = tables.records(spark, tables_dir)
    first, second = records.agg(F.percentile_approx("timestamp", [0.4, 0.7])).first()[0]
    time = F.col("timestamp")
    folder = f"{scratch_dir}/topic"
    target = StreamTarget(f"{scratch_dir}/pairs", f"{scratch_dir}/checkpoint")
    # No record comes more than 30 days late, so no pair may be missing.
    for number, arrival in enumerate([time < first, (time >= first) & (time < second), time >= second]):
        records.where(arrival).coalesce(1).write.parquet(f"{folder}/{number}")
        run_to_end(stream_checkouts_with_views(spark, RetainedTopic(folder), target, NOW, state_partitions=2))
    assert _rows(read_landed(spark, target.sink)) == _rows(checkouts_with_views(decode_records(records)))


def test_unknown_connection_only_fails_its_own_tables(spark, small_tables, scratch_dir):
    config = "domain: {}\nsources:\n  - type: database\n    connection_id: {}\n    tables:\n      - {{table_name: shop_users, destination_path: u/{}}}\n"
    configs = spark.createDataFrame(
        [(f"{name}.yaml", config.format(name, name, extra)) for name, extra in
         [("known", ", slice_column: user_id, slices: 3"), ("alias", ""), ("unknown", "")]], "file_name string, content string")
    databases = {"known": ParquetDatabase(small_tables), "alias": ParquetDatabase(small_tables)}
    report = {row["domain"]: (row["rows"], row["status"]) for row in ingest(spark, configs, databases.__getitem__, scratch_dir).collect()}
    rows = tables.users(spark, small_tables).count()
    assert report == {"known": (rows, "ok"), "alias": (rows, "ok"), "unknown": (None, "failed")}


def test_rows_with_maps_are_deduplicated(spark):
    rows = spark.createDataFrame([(1, {"b": 2}, "x"), (1, {"a": 1}, "y"), (None, None, "z"), (None, {"a": 1}, "z")],
                                 "id long, extra map<string, int>, name string")
    assert [tuple(row) for row in deduplicate(rows, ["id"]).orderBy("id").collect()] == [(None, None, "z"), (1, {"a": 1}, "y")]
