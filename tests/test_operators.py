"""Generic operators against brute-force versions on built inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverline.operators import deduplicate, top_k, top_k_per_group
from silverline.operators.sessions import sessionize
from silverline.operators.sketches import frequent_items
from silverline.sources.database import slice_predicates

UTC = dt.timezone.utc


def _brute_sessions(events, gap):
    out = []
    by_user = {}
    for user, ts, action in events:
        by_user.setdefault(user, []).append((ts, action))
    for user, items in by_user.items():
        items.sort(key=lambda item: item[0])
        current = None
        for ts, action in items:
            if current is None or ts - current["end"] > gap:
                current = {"user": user, "start": ts, "end": ts, "events": 0, "views": 0}
                out.append(current)
            current["end"] = ts
            current["events"] += 1
            current["views"] += action == "view_item"
    return sorted((s["user"], s["start"], s["end"], s["events"], s["views"]) for s in out)


def test_sessions_match_brute_force_with_a_hot_user(spark):
    rng = random.Random(7)
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    events = []
    for _ in range(3000):
        user = 1 if rng.random() < 0.4 else rng.randint(2, 30)  # user 1 is hot
        minutes = rng.choice([rng.randint(0, 4 * 24 * 60), 60 * 24 - 10, 60 * 24 + 10])
        ts = start + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 30]))
        events.append((user, ts, rng.choice(["view_item", "checkout", None])))
    # Exactly thirty minutes apart stays in one session; a microsecond more splits.
    edge = start + dt.timedelta(days=10)
    events += [(99, edge, "view_item"), (99, edge + dt.timedelta(minutes=30), "view_item"),
               (99, edge + dt.timedelta(minutes=60, microseconds=1), "view_item")]
    df = spark.createDataFrame(events, "user_id int, timestamp timestamp, action string")
    got = sessionize(df, "user_id", "timestamp", 30 * 60, {
        "events": F.lit(1), "views": F.when(F.col("action") == "view_item", 1).otherwise(0)},
        bucket_seconds=6 * 3600)
    rows = sorted((r.user_id, r.session_start.astimezone(UTC), r.session_end.astimezone(UTC),
                   r.events, r.views) for r in got.collect())
    assert rows == _brute_sessions(events, dt.timedelta(minutes=30))


def test_frequent_items_finds_every_heavy_item_and_bounds_error(spark):
    rng = random.Random(3)
    values = [17] * 3000 + [5] * 400 + [8] * 95 + [rng.randint(100, 5000) for _ in range(6505)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "product_id int").repartition(7)
    found = {r.item: r.estimate for r in frequent_items(df, "product_id", 0.01, 0.001).collect()}
    exact = Counter(values)
    total = len(values)
    for item, count in exact.items():
        if count >= 0.01 * total:
            assert item in found
        if count < 0.009 * total:
            assert item not in found
    for item, estimate in found.items():
        assert exact[item] - 0.001 * total <= estimate <= exact[item]


@settings(max_examples=40, deadline=None)
@given(lower=st.integers(-50, 150), width=st.integers(0, 200), slices=st.integers(1, 12))
def test_slices_cover_every_row_once(lower, width, slices):
    ids = list(range(-20, 220)) + [None]
    preds = slice_predicates("order_id", lower, lower + width, slices)

    def holds(pred, v):
        if pred == "1 = 1":
            return True
        if v is None:
            return "IS NULL" in pred
        text = pred.replace(" OR order_id IS NULL", "").replace("order_id", "v").replace(" AND ", " and ")
        return bool(eval(text, {"v": v}))

    for v in ids:
        assert sum(holds(p, v) for p in preds) == 1, (v, preds)


def test_dedup_keeps_one_whole_input_row_per_key_and_is_idempotent(spark):
    rng = random.Random(11)
    rows = [(rng.choice([1, 2, 3, None]), rng.choice(["a", "b", None]), rng.randint(0, 3))
            for _ in range(200)]
    df = spark.createDataFrame(rows, "k int, s string, n int")
    once = deduplicate(df, ["k"])
    got = [tuple(r) for r in once.collect()]
    assert sorted({r[0] for r in got}, key=str) == sorted({r[0] for r in rows}, key=str)
    assert len(got) == len({r[0] for r in rows})
    assert set(got) <= set(rows)
    # The survivor is the smallest row of its key, nulls first.
    for key in {r[0] for r in rows}:
        copies = [r for r in rows if r[0] == key]
        best = min(copies, key=lambda r: ((r[1] is not None, r[1] or ""), r[2]))
        assert best in got
    assert sorted(map(tuple, deduplicate(once, ["k"]).collect()), key=str) == sorted(got, key=str)


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame([(g, i, float(i % 7)) for g in range(3) for i in range(50)],
                               "g int, i int, v double")
    top = [r.i for r in top_k(df.where("g = 0"), 3, F.col("v").desc(), F.col("i")).collect()]
    assert top == [6, 13, 20]
    per = top_k_per_group(df, ["g"], 2, [F.col("v").desc(), F.col("i")])
    assert sorted((r.g, r["rank"], r.i) for r in per.collect()) == \
        [(g, k + 1, i) for g in range(3) for k, i in enumerate([6, 13])]
