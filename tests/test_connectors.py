"""Connector options and guards (Kafka and JDBC are not reachable in tests)."""

from __future__ import annotations

import pytest

from silverline.layout import Lake, join_path
from silverline.sinks.warehouse import JdbcWarehouse
from silverline.sources.database import JdbcDatabase, check_identifier, slice_predicates
from silverline.sources.topic import KafkaTopic
from silverline.streaming.bronze import StreamTarget


def test_kafka_reads_from_the_earliest_offset_and_survives_lost_offsets():
    opts = KafkaTopic("broker:9092", "web_events", max_offsets_per_trigger=1000,
                      min_partitions=64).options()
    assert opts["subscribe"] == "web_events"
    assert opts["startingOffsets"] == "earliest"
    assert opts["failOnDataLoss"] == "false"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["minPartitions"] == "64"


def test_jdbc_reads_keep_zone_less_times_and_fetch_in_batches():
    # Made-up connection settings for the test.
    opts = JdbcDatabase("jdbc:postgresql://db/shop", {"user": "reader"}).options()
    assert opts["preferTimestampNTZ"] == "true" and opts["fetchsize"] == "10000"
    assert opts["user"] == "reader"


def test_jdbc_publish_replaces_the_table():
    opts = JdbcWarehouse("jdbc:postgresql://wh/bi", truncate=True).write_options()
    assert opts["truncate"] == "true" and opts["numPartitions"] == "8"


@pytest.mark.parametrize("name", ["orders; drop table users", "a b", "", "1abc", "x.y.z"])
def test_table_names_must_be_plain_identifiers(name):
    with pytest.raises(ValueError):
        check_identifier(name)


def test_schema_qualified_names_are_allowed():
    assert check_identifier("public.orders") == "public.orders"


def test_slices_are_disjoint_half_open_ranges():
    assert slice_predicates("id", 0, 100, 4) == [
        "id < 25 OR id IS NULL", "id >= 25 AND id < 50", "id >= 50 AND id < 75", "id >= 75"]
    assert slice_predicates("id", 5, 5, 4) == ["1 = 1"]


def test_paths_refuse_parent_segments():
    assert join_path("s3a://lake/", "bronze", "/retail/orders/") == "s3a://lake/bronze/retail/orders"
    with pytest.raises(ValueError):
        join_path("/lake", "misc/../../etc")


def test_sink_and_checkpoint_come_from_one_spec():
    target = StreamTarget.in_lake(Lake("s3a://lake"), "bronze", "events_stream")
    assert target.sink == "s3a://lake/bronze/retail/events_stream"
    assert target.checkpoint == "s3a://lake/_checkpoints/retail/bronze_events_stream"


def test_retained_topic_reads_a_file_or_a_folder(spark, small_tables, scratch_dir):
    from silverline.sources.topic import RetainedTopic

    single = RetainedTopic(f"{small_tables}/event_messages.parquet").read(spark)
    folder = f"{scratch_dir}/event_messages.parquet"
    single.write.parquet(folder)
    assert RetainedTopic(folder).read(spark).count() == single.count()


def test_nanosecond_exports_become_microsecond_timestamps(spark, scratch_dir):
    import datetime as dt

    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    from silverline.sources.database import ParquetDatabase

    frame = pd.DataFrame({
        "id": [1, 2, 3],
        "local": pd.to_datetime(["2025-03-09 02:30:00.123456789", "1969-12-31 23:59:59.999999999", None]),
        "instant": pd.to_datetime(["2025-01-01 00:00:00.000001999", "2025-06-30 23:59:59.999999", None],
                                  format="ISO8601").tz_localize("UTC"),
    })
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False),
                   f"{scratch_dir}/legacy.parquet", version="2.6", coerce_timestamps=None)
    df = ParquetDatabase(scratch_dir).read(spark, "legacy")
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "timestamp_ntz", "timestamp"]
    rows = {r.id: r for r in df.collect()}
    assert rows[1].local == dt.datetime(2025, 3, 9, 2, 30, 0, 123456)
    assert rows[2].local == dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
    assert rows[1].instant.astimezone(dt.timezone.utc) == dt.datetime(2025, 1, 1, 0, 0, 0, 1, tzinfo=dt.timezone.utc)
    assert rows[3].local is None and rows[3].instant is None


def test_object_store_settings_take_keys_from_the_environment(monkeypatch):
    from silverline.session import object_store_settings

    # Made-up credentials for the test.
    monkeypatch.setenv("TEST_LAKE_KEY", "key-for-test")
    monkeypatch.setenv("TEST_LAKE_SECRET", "secret-for-test")
    conf = object_store_settings("http://store:9000", "TEST_LAKE_KEY", "TEST_LAKE_SECRET")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "key-for-test"
    assert "spark.hadoop.fs.s3a.access.key" not in object_store_settings("https://s3", "NO_SUCH", "NONE")


def test_narrow_ranges_give_fewer_slices():
    assert slice_predicates("id", 0, 1, 2) == ["1 = 1"]
    assert slice_predicates("id", 0, 2, 5) == ["id < 1 OR id IS NULL", "id >= 1"]
