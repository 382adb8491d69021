"""Property tests: parsing against a plain-Python statement of the rule, and round trips."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverline.functions import decode_event, encode_json, lenient_double

UTC = dt.timezone.utc
_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_amount(text):
    """The amount rule in plain Python."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if _NUMBER.fullmatch(t):
        return float(t)
    low = t.lower()
    if re.fullmatch(r"[+-]?nan", low):
        return math.nan
    if re.fullmatch(r"\+?inf(inity)?", low):
        return math.inf
    if re.fullmatch(r"-inf(inity)?", low):
        return -math.inf
    return None


amount_texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t0123456789.,+-eEaINnfity$", max_size=12),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.decimals(allow_nan=False, allow_infinity=False, places=2).map(str),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(amount_texts, min_size=1, max_size=40))
def test_lenient_double_follows_the_rule(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", lenient_double(F.col("t")).alias("v")).collect()
    for row in rows:
        want = expected_amount(row.t)
        if want is None:
            assert row.v is None, row
        elif math.isnan(want):
            assert math.isnan(row.v), row
        else:
            assert row.v == want, row


event_rows = st.tuples(
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2200, 1, 1))
              .map(lambda d: d.replace(tzinfo=UTC))),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(event_rows, min_size=1, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "event_id string, user_id int, product_id int, "
                                     "action string, timestamp timestamp")
    back = (df.select(encode_json(*df.columns).alias("value"))
            .select(decode_event(F.col("value")).alias("e")).select("e.*"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def _sessions_by_brute_force(rows, gap):
    out = []
    for user in {u for u, _ in rows}:
        times = sorted(t for u, t in rows if u == user)
        start = prev = None
        count = 0
        for t in times:
            if prev is not None and t - prev > gap:
                out.append((user, start, prev, count))
                start, count = None, 0
            if start is None:
                start = t
            prev = t
            count += 1
        out.append((user, start, prev, count))
    return sorted(out)


session_rows = st.lists(
    st.tuples(st.integers(1, 3),
              st.integers(0, 3 * 24 * 60).map(lambda m: dt.datetime(2025, 1, 1, tzinfo=UTC)
                                              + dt.timedelta(minutes=m))),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(session_rows, st.sampled_from([1800, 3600, 86_400]))
def test_sessions_match_brute_force(spark, rows, bucket_seconds):
    from silverline.operators.sessions import sessionize

    df = spark.createDataFrame(rows, "user_id int, timestamp timestamp")
    got = sessionize(df, "user_id", "timestamp", 30 * 60, {"events": F.lit(1)},
                     bucket_seconds=bucket_seconds)
    result = sorted((r.user_id, r.session_start.astimezone(UTC), r.session_end.astimezone(UTC),
                     r.events) for r in got.collect())
    assert result == _sessions_by_brute_force(rows, dt.timedelta(minutes=30))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 400)), min_size=200, max_size=1500),
       st.integers(1, 5))
def test_frequent_items_bounds_hold_when_summaries_are_pruned(spark, values, partitions):
    from collections import Counter

    from silverline.operators.sketches import frequent_items

    support, tolerance = 0.1, 0.05  # summaries of at most 80 counters per task
    df = spark.createDataFrame([(v,) for v in values], "item_id int").repartition(partitions)
    found = {r.item: r.estimate for r in frequent_items(df, "item_id", support, tolerance).collect()}
    exact, total = Counter(values), len(values)
    for item, count in exact.items():
        if count >= support * total:
            assert item in found
    for item, estimate in found.items():
        assert exact[item] - total / 81 <= estimate <= exact[item]
        assert exact[item] >= (support - tolerance / 2) * total
