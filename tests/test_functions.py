"""Column functions: lenient numbers, event times, JSON shapes, UTC calendars, encoding."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from silverline.functions import (
    decode_event,
    encode_json,
    hour_start_utc,
    json_shape,
    lenient_double,
    parse_event_time,
    utc_date,
)

UTC = dt.timezone.utc


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_lenient_double_accepts_plain_numbers_and_special_spellings(spark):
    cases = {
        "12.34": 12.34, " 58.74 ": 58.74, "\t4.0\t": 4.0, "69": 69.0, "-17.53": -17.53,
        "0.3098e2": 30.98, "50.95000": 50.95, "+3": 3.0, "5.": 5.0, ".5": 0.5,
        "NaN": "nan", "nan": "nan", "Infinity": math.inf, "-Infinity": -math.inf,
        "inf": math.inf, "INF": math.inf,
        "abc": None, "n/a": None, "49,92": None, "$33.86": None, "": None, "   ": None,
        "1d": None, "0x1p3": None, "1e": None, "--1": None, None: None,
    }
    rows = _one_col(spark, list(cases)).select("v", lenient_double(F.col("v")).alias("d")).collect()
    for row in rows:
        want = cases[row.v]
        if want == "nan":
            assert math.isnan(row.d), row
        else:
            assert row.d == want, row


def test_event_time_forms(spark):
    base = dt.datetime(2025, 1, 1, 3, 5, 59, tzinfo=UTC)
    cases = {
        "2025-01-01T03:05:59": base,
        "2025-01-01 03:05:59": base,
        "2025-01-01T03:05:59Z": base,
        "2025-01-01T03:05:59+00:00": base,
        "2025-01-01T05:05:59+02:00": base,
        "2025-01-01T03:05:59.123456": base.replace(microsecond=123456),
        "2025-01-01T03:05:59.5": base.replace(microsecond=500000),
        "2025-01-01T03:05:59.1234567": None,
        "2025-01-01": None, "nope": None, "": None, "2025-02-30T00:00:00": None, None: None,
    }
    rows = _one_col(spark, list(cases)).select("v", parse_event_time(F.col("v")).alias("t")).collect()
    for row in rows:
        want = cases[row.v]
        got = None if row.t is None else row.t.replace(tzinfo=UTC)
        assert got == want, row


def test_json_shapes(spark):
    cases = {None: "null_value", "": "empty", "  \t": "empty", "{}": "object",
             '{"a": 1}': "object", "[1, 2]": "not_object", "null": "not_object",
             "5": "not_object", "-1.5e3": "not_object", '"text"': "not_object",
             "true": "not_object", "{bad": "not_json", '{"a": 1': "not_json", "nul": "not_json"}
    rows = _one_col(spark, list(cases)).select("v", json_shape(F.col("v")).alias("s")).collect()
    assert {r.v: r.s for r in rows} == cases


def test_decode_keeps_good_fields_and_nulls_bad_ones(spark):
    # Made-up messages for the test, covering one kind of damage each.
    values = [
        '{"event_id":"evt_1","user_id":1,"product_id":1,"action":"view_item","timestamp":"2024-01-01T23:59:59.123456"}',
        '{"event_id":"evt_5","user_id":"7","product_id":3,"action":"checkout","timestamp":"nope"}',
        '{"event_id":"evt_6","user_id":4294967296,"product_id":2.5,"Action":"view_item","extra":true}',
        "{bad", "[1]", None,
    ]
    df = _one_col(spark, values).select(decode_event(F.col("v")).alias("e")).select("e.*")
    rows = [tuple(r) for r in df.collect()]
    assert rows[0][:4] == ("evt_1", 1, 1, "view_item")
    assert rows[0][4].replace(tzinfo=UTC) == dt.datetime(2024, 1, 1, 23, 59, 59, 123456, tzinfo=UTC)
    assert rows[1] == ("evt_5", None, 3, "checkout", None)
    assert rows[2] == ("evt_6", None, None, None, None)
    assert rows[3:] == [(None,) * 5] * 3


def test_utc_calendar_ignores_session_zone(spark):
    ts = dt.datetime(2025, 1, 1, 23, 30, tzinfo=UTC)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.createDataFrame([(ts,)], "t timestamp").select(
            utc_date(F.col("t")).alias("d"), hour_start_utc(F.col("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.date(2025, 1, 1)
    # Collected instants are shown in the Python process's zone; compare as instants.
    assert row.h.astimezone(UTC) == dt.datetime(2025, 1, 1, 23, 0, tzinfo=UTC)


def test_encode_then_decode_round_trips_exactly(spark):
    rows = [("evt_ü", 1, None, "view_item", dt.datetime(2025, 3, 1, 0, 0, 0, 1, tzinfo=UTC)),
            (None, None, None, None, None),
            ("evt_2", -5, 7, "checkout ", dt.datetime(2025, 3, 1, 23, 59, 59, 999999, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "event_id string, user_id int, product_id int, "
                                     "action string, timestamp timestamp")
    back = (df.select(encode_json(*df.columns).alias("value"))
            .select(decode_event(F.col("value")).alias("e")).select("e.*"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
