"""Ingest, refresh, publish, streaming and compaction against a scratch lake."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from silverline import fs
from silverline.functions.json import EVENT_SCHEMA_DDL
from silverline.layout import Lake, join_path
from silverline.plans import events, lake_jobs, tables
from silverline.plans.incremental import merge_new_events
from silverline.plans.ingest import snapshot_table
from silverline.plans.refresh import refresh
from silverline.sinks.compaction import compact, current_version, read_current
from silverline.sinks.files import write_layer
from silverline.sources.configs import config_validation
from silverline.sources.layers import LayerMissing, read_landed
from silverline.sources.topic import RetainedTopic
from silverline.streaming.bronze import StreamTarget, UnpairedSink, land_events, run_to_end

NOW = {"availableNow": True}


def _nan_safe(value):
    return "NaN" if isinstance(value, float) and value != value else value


def _multiset(df):
    return sorted((tuple(_nan_safe(v) for v in r) for r in df.collect()), key=str)


def test_config_statuses(spark):
    # Made-up config files for the test.
    files = [
        ("a.yaml", "domain: shop\nsources:\n  - type: database\n    tables:\n"
                   "      - {table_name: t1, destination_path: x/}\n      - {table_name: t2, destination_path: y/}\n"
                   "  - type: api\n  - type: Database\n    tables: [{table_name: t3}]\n"),
        ("b.yaml", "owner: me\n"), ("c.yaml", ""), ("d.yaml", "# nothing\n"),
        ("e.yaml", "domain: [unclosed\n"), ("f.yaml", "- just\n- a list\n"),
        ("g.yml", "domain: g\n"), ("h.YAML", "domain: h\n"), ("i.yaml", "domain: i\nsources: []\n"),
    ]
    df = spark.createDataFrame(files, "file_name string, content string")
    got = {r.file_name: (r.status, r.domain, r.database_tables, r.other_sources)
           for r in config_validation(df).collect()}
    assert got == {
        "a.yaml": ("loaded", "shop", 2, 2), "b.yaml": ("loaded", "default_domain", 0, 0),
        "c.yaml": ("empty", None, None, None), "d.yaml": ("empty", None, None, None),
        "e.yaml": ("invalid", None, None, None), "f.yaml": ("invalid", None, None, None),
        "g.yml": ("ignored", None, None, None), "h.YAML": ("ignored", None, None, None),
        "i.yaml": ("loaded", "i", 0, 0),
    }


def test_config_ingest_reports_each_table_and_continues_after_failures(spark, tables_dir, scratch_dir):
    report = lake_jobs.config_ingest_job(spark, tables_dir)
    rows = {(r.domain, r.table_name, r.destination): (r.rows, r.status) for r in report.collect()}
    orders = tables.orders(spark, tables_dir).count()
    users = tables.users(spark, tables_dir).count()
    assert rows[("retail", "shop_orders", "retail/orders/shop_orders.parquet")] == (orders, "ok")
    assert rows[("retail", "shop_users", "retail/users/shop_users.parquet")] == (users, "ok")
    assert rows[("default_domain", "shop_users", "misc/usersshop_users.parquet")] == (users, "ok")
    assert rows[("finance", "gl_actuals", "finance/actuals/gl_actuals.parquet")] == (None, "failed")


def test_snapshot_replaces_and_keeps_values(spark, tables_dir, scratch_dir):
    db = tables.source_database(tables_dir)
    bronze = join_path(scratch_dir, "bronze")
    for _ in range(2):
        assert snapshot_table(spark, db, "shop_orders", bronze, "retail/orders/") == \
            tables.orders(spark, tables_dir).count()
    back = spark.read.parquet(join_path(bronze, "retail/orders/shop_orders.parquet"))
    source = tables.orders(spark, tables_dir)
    assert back.schema == source.schema
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_snapshot_refuses_parent_paths(spark, tables_dir, scratch_dir):
    with pytest.raises(ValueError):
        snapshot_table(spark, tables.source_database(tables_dir), "shop_orders",
                       join_path(scratch_dir, "bronze"), "../outside/")


def test_refresh_layers_agree_and_rerun_is_stable(spark, tables_dir, scratch_dir):
    lake = Lake(scratch_dir)
    lake_jobs.stage_bronze(spark, tables_dir, lake)
    first = {(r.layer, r.table_name): (r.rows, r.status) for r in refresh(spark, lake).collect()}
    gold_before = _multiset(spark.read.parquet(lake.gold("daily_sales")))
    second = {(r.layer, r.table_name): (r.rows, r.status) for r in refresh(spark, lake).collect()}
    assert first == second
    assert _multiset(spark.read.parquet(lake.gold("daily_sales"))) == gold_before
    silver = spark.read.parquet(lake.silver("orders"))
    gold = spark.read.parquet(lake.gold("daily_sales"))
    assert gold.agg(F.sum("total_orders")).first()[0] == silver.where("order_id is not null").count()


def test_refresh_skips_missing_events_and_fails_without_orders(spark, tables_dir, scratch_dir):
    lake = Lake(scratch_dir)
    with pytest.raises(LayerMissing):
        refresh(spark, lake)
    snapshot_table(spark, tables.source_database(tables_dir), "shop_orders", lake.bronze_root(),
                   "retail/orders/")
    report = {(r.layer, r.table_name): (r.rows, r.status) for r in refresh(spark, lake).collect()}
    assert report[("silver", "events")] == (None, "skipped")
    assert report[("gold", "product_engagement")] == (None, "skipped")
    assert report[("silver", "orders")][1] == "written"


def _stage_arrivals(spark, tables_dir, folder):
    records = tables.records(spark, tables_dir)
    first = records.where("offset % 2 = 0")
    second = records.where("offset % 2 = 1")
    return records, first, second


def test_stream_restart_lands_every_record_once(spark, small_tables, scratch_dir):
    lake = Lake(scratch_dir)
    folder = join_path(scratch_dir, "topic")
    records, first, second = _stage_arrivals(spark, small_tables, folder)
    topic = RetainedTopic(folder)
    target = StreamTarget.in_lake(lake, "bronze", "events_stream")
    first.coalesce(1).write.parquet(join_path(folder, "a"))
    run_to_end(land_events(spark, topic, target, NOW))
    after_first = read_landed(spark, target.sink, EVENT_SCHEMA_DDL).count()
    second.coalesce(1).write.parquet(join_path(folder, "b"))
    run_to_end(land_events(spark, topic, target, NOW))
    after_second = read_landed(spark, target.sink, EVENT_SCHEMA_DDL).count()
    run_to_end(land_events(spark, topic, target, NOW))
    landed = read_landed(spark, target.sink, EVENT_SCHEMA_DDL)
    assert (after_first, after_second, landed.count()) == \
        (first.count(), records.count(), records.count())
    assert _multiset(landed) == _multiset(events.decode_records(records))


def test_sink_without_its_checkpoint_is_refused(spark, small_tables, scratch_dir):
    lake = Lake(scratch_dir)
    target = StreamTarget.in_lake(lake, "bronze", "events_stream")
    run_to_end(land_events(spark, tables.topic(small_tables), target, NOW))
    orphaned = StreamTarget(target.sink, join_path(scratch_dir, "fresh_checkpoint"))
    with pytest.raises(UnpairedSink):
        land_events(spark, tables.topic(small_tables), orphaned, NOW)


def test_stream_silver_equals_batch_ids(spark, small_tables):
    streamed = lake_jobs.stream_silver_events_job(spark, small_tables)
    batch = events.clean_events(events.decode_records(tables.records(spark, small_tables)))
    assert streamed.count() == batch.count()
    assert streamed.select("event_id").exceptAll(batch.select("event_id")).count() == 0


def test_stream_engagement_equals_gold_over_streamed_silver(spark, small_tables):
    streamed = lake_jobs.stream_product_engagement_job(spark, small_tables)
    silver = lake_jobs.stream_silver_events_job(spark, small_tables)
    assert streamed.count() == events.product_engagement(silver).count()
    totals = streamed.agg(F.sum("views"), F.sum("added_to_cart"), F.sum("checkouts")).first()
    counts = silver.agg(F.count_if(F.col("action") == "view_item"),
                        F.count_if(F.col("action") == "add_to_cart"),
                        F.count_if(F.col("action") == "checkout")).first()
    assert tuple(totals) == tuple(counts)


def test_topic_publish_round_trips(spark, small_tables):
    messages = lake_jobs.events_topic_publish_job(spark, small_tables)
    assert messages.where("key is not null").count() == 0
    decoded = events.decode_records(messages)
    assert _multiset(decoded) == _multiset(events.decode_records(tables.records(spark, small_tables)))


def test_compaction_keeps_rows_and_reduces_files(spark, small_tables, scratch_dir):
    source = join_path(scratch_dir, "log")
    bronze = events.decode_records(tables.records(spark, small_tables))
    write_layer(bronze.repartition(40), source)
    table = join_path(scratch_dir, "compacted")
    version = compact(spark, source, table, target_file_bytes=64 << 20, schema=EVENT_SCHEMA_DDL)
    assert current_version(spark, table) == version
    assert fs.data_file_count(spark, join_path(table, version)) < fs.data_file_count(spark, source)
    assert _multiset(read_current(spark, table, EVENT_SCHEMA_DDL)) == _multiset(bronze)
    again = compact(spark, table, table, target_file_bytes=64 << 20, schema=EVENT_SCHEMA_DDL)
    assert again != version and _multiset(read_current(spark, table)) == _multiset(bronze)


def test_insert_only_merge_is_idempotent(spark, small_tables, scratch_dir):
    records = tables.records(spark, small_tables)
    old = events.decode_records(records.where("offset % 3 = 0"))
    new = events.decode_records(records)
    path = join_path(scratch_dir, "silver_events")
    write_layer(events.clean_events(old), path)
    before = _multiset(spark.read.parquet(path))
    inserted = merge_new_events(spark, path, new)
    after = spark.read.parquet(path)
    assert after.count() == events.clean_events(new).count()
    assert inserted == after.count() - len(before)
    kept = set(before)
    assert kept <= set(tuple(r) for r in after.collect())
    assert merge_new_events(spark, path, new) == 0


def test_late_redelivery_changes_neither_streaming_silver_nor_gold(spark, small_tables, scratch_dir):
    from silverline.streaming.gold import read_changelog, stream_product_engagement
    from silverline.streaming.silver import stream_silver_events

    lake = Lake(scratch_dir)
    folder = join_path(scratch_dir, "topic")
    records = tables.records(spark, small_tables)
    records.coalesce(1).write.parquet(join_path(folder, "a"))
    topic = RetainedTopic(folder)
    silver_target = StreamTarget.in_lake(lake, "silver", "events")
    gold_target = StreamTarget.in_lake(lake, "gold", "product_engagement")
    run_to_end(stream_silver_events(spark, topic, silver_target, NOW, state_partitions=4))
    run_to_end(stream_product_engagement(spark, topic, gold_target, NOW, state_partitions=4))
    silver_before = _multiset(read_landed(spark, silver_target.sink).drop("_processed_at"))
    gold_before = _multiset(read_changelog(spark, gold_target.sink, ["product_id"]))
    # The same records arrive again later: every one is a redelivery.
    records.coalesce(1).write.parquet(join_path(folder, "b"))
    run_to_end(stream_silver_events(spark, topic, silver_target, NOW, state_partitions=4))
    run_to_end(stream_product_engagement(spark, topic, gold_target, NOW, state_partitions=4))
    assert _multiset(read_landed(spark, silver_target.sink).drop("_processed_at")) == silver_before
    assert _multiset(read_changelog(spark, gold_target.sink, ["product_id"])) == gold_before


def test_bounded_redelivery_window_keeps_ids_within_it_unique(spark, small_tables, scratch_dir):
    from silverline.streaming.silver import stream_silver_events

    lake = Lake(scratch_dir)
    target = StreamTarget.in_lake(lake, "silver", "events")
    run_to_end(stream_silver_events(spark, tables.topic(small_tables), target, NOW,
                                    state_partitions=4, redelivery_window="3650 days"))
    streamed = read_landed(spark, target.sink)
    batch = events.clean_events(events.decode_records(tables.records(spark, small_tables)))
    # A window longer than the topic's history behaves like the unbounded dedup.
    assert streamed.count() == batch.count()
    assert streamed.groupBy("event_id").count().where("count > 1").count() == 0


def _expected_config_rows(files):
    """The config rules restated in plain Python, file by file."""
    import yaml

    out = {}
    for name, content in files:
        if not name.endswith(".yaml"):
            out[name] = ("ignored", None, None, None)
            continue
        try:
            doc = yaml.safe_load(content)
        except yaml.YAMLError:
            out[name] = ("invalid", None, None, None)
            continue
        if doc is None:
            out[name] = ("empty", None, None, None)
        elif not isinstance(doc, dict):
            out[name] = ("invalid", None, None, None)
        else:
            sources = doc.get("sources") or []
            tables_ = sum(len(s.get("tables") or []) for s in sources if s.get("type") == "database")
            others = sum(1 for s in sources if s.get("type") != "database")
            out[name] = ("loaded", doc.get("domain", "default_domain"), tables_, others)
    return out


def test_config_folder_statuses_match_the_rules(spark, tables_dir):
    files = [(r.file_name, r.content) for r in tables.configs(spark, tables_dir).collect()]
    got = {r.file_name: (r.status, r.domain, r.database_tables, r.other_sources)
           for r in lake_jobs.config_validation_job(spark, tables_dir).collect()}
    assert got == _expected_config_rows(files)


def test_config_ingest_reports_one_row_per_database_table_entry(spark, tables_dir):
    import yaml

    expected = []
    for r in tables.configs(spark, tables_dir).collect():
        if not r.file_name.endswith(".yaml"):
            continue
        try:
            doc = yaml.safe_load(r.content)
        except yaml.YAMLError:
            continue
        if not isinstance(doc, dict):
            continue
        for source in doc.get("sources") or []:
            if source.get("type") == "database":
                for t in source.get("tables") or []:
                    expected.append((doc.get("domain", "default_domain"), t["table_name"],
                                     f"{t['destination_path']}{t['table_name']}.parquet"))
    got = [(r.domain, r.table_name, r.destination) for r in
           lake_jobs.config_ingest_job(spark, tables_dir).collect()]
    assert sorted(got) == sorted(expected)


def _topic_batch(spark, folder, name, events_):
    # Made-up topic records for the test: one JSON event per record.
    rows = [("web_events", 0, i, dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc), 0, None,
             bytearray(json.dumps({"event_id": f"evt_{name}_{i}", "user_id": 1, "product_id": 1,
                                   "action": "view_item", "timestamp": ts}).encode()))
            for i, ts in enumerate(events_)]
    from silverline.sources.topic import KAFKA_RECORD_DDL

    spark.createDataFrame(rows, KAFKA_RECORD_DDL).coalesce(1).write.parquet(join_path(folder, name))


def test_watermark_finalises_windows_and_drops_records_later_than_it(spark, scratch_dir):
    from silverline.streaming.gold import stream_watermarked_window_counts

    lake = Lake(scratch_dir)
    folder = join_path(scratch_dir, "topic")
    target = StreamTarget.in_lake(lake, "gold", "windows")
    topic = RetainedTopic(folder, max_files_per_trigger=1)

    def run():
        run_to_end(stream_watermarked_window_counts(spark, topic, target, lateness="2 hours",
                                                    trigger=NOW, state_partitions=2))

    _topic_batch(spark, folder, "a", ["2025-01-01T10:15:00", "2025-01-01T10:45:00"])
    _topic_batch(spark, folder, "b", ["2025-01-01T15:10:00"])
    _topic_batch(spark, folder, "c", ["2025-01-01T20:00:00"])
    _topic_batch(spark, folder, "d", ["2025-01-01T20:30:00", "2025-01-01T09:30:00"])
    run()
    got = {(r.window_start.astimezone(dt.timezone.utc).hour, r.events)
           for r in read_landed(spark, target.sink).collect()}
    # A batch drops input older than the watermark reached by the batches before the
    # previous one (08:45, 13:10, 18:00 after a, b, c). 10:00 counts both on-time
    # records; 09:30 arrives in d, past 13:10, and is dropped; 15:00 is final once the
    # watermark passes 16:00; 20:00 stays open.
    assert got == {(10, 2), (15, 1)}
