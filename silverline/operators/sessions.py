"""Gap-based sessions that stay balanced when one user holds a large share of events.

A plain ``lag`` over ``partitionBy(user)`` sends every event of a user to one task.
Here events are first split into fixed time buckets per user, so the ordered work
runs per (user, bucket); only small per-bucket and per-partial-session summaries are
ordered per user:

1. Per (user, bucket), the latest event time; per user, the previous bucket's latest
   time (a window over one row per user-bucket).
2. Per (user, bucket), ordered by time: an event starts a session when it is the
   user's first or comes more than ``gap`` after the previous event.
3. Events are folded into partial sessions keyed by (user, bucket, start), where a
   missing start means "continues a session from an earlier bucket".
4. Per user, over partial sessions only, each continuation takes the latest earlier
   start; partials with the same start are merged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def sessionize(df: DataFrame, user: str, ts: str, gap_seconds: int,
               measures: Mapping[str, Column],
               bucket_seconds: int = 86_400) -> DataFrame:
    """One row per session: ``user``, ``session_start``, ``session_end`` and measures.

    ``measures`` maps an output name to a per-event number that is summed over the
    session (``lit(1)`` counts events). Rows with a null user or time must be removed
    by the caller.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    events = df.withColumn(_BUCKET, F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    for name, value in measures.items():
        events = events.withColumn(f"_m_{name}", value)

    per_bucket = events.groupBy(user, _BUCKET).agg(F.max(ts).alias("_bucket_last"))
    prev_bucket_last = F.lag("_bucket_last").over(Window.partitionBy(user).orderBy(_BUCKET))
    carry = per_bucket.select(user, _BUCKET, prev_bucket_last.alias("_prev_bucket_last"))

    in_bucket = Window.partitionBy(user, _BUCKET).orderBy(ts)
    with_prev = events.join(carry, [user, _BUCKET])
    prev = F.coalesce(F.lag(ts).over(in_bucket), F.col("_prev_bucket_last"))
    starts = with_prev.withColumn(
        "_is_start", prev.isNull() | ((micros - F.unix_micros(prev)) > F.lit(gap)))
    local_start = F.max(F.when(F.col("_is_start"), F.col(ts))).over(in_bucket)
    tagged = starts.withColumn("_local_start", local_start)

    partial_aggs = [F.min(ts).alias("_first"), F.max(ts).alias("_last")]
    for name in measures:
        partial_aggs.append(F.sum(f"_m_{name}").alias(f"_m_{name}"))
    partials = tagged.groupBy(user, _BUCKET, "_local_start").agg(*partial_aggs)

    carried = F.last("_local_start", ignorenulls=True).over(
        Window.partitionBy(user).orderBy(F.col(_BUCKET), F.col("_local_start").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    resolved = partials.withColumn("session_start", carried)

    final_aggs = [F.max("_last").alias("session_end")]
    for name in measures:
        final_aggs.append(F.sum(f"_m_{name}").cast("bigint").alias(name))
    return resolved.groupBy(user, "session_start").agg(*final_aggs)
