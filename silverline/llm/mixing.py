"""Mix sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent and normalised: one keeps
the corpus as it is, zero gives all sources the same weight. The exponent is found by
narrowing an interval until the mixture meets a target entropy, or repeats no source more
than allowed. The weights are then turned into documents: a source's budget pays for whole
passes over it and for a leading part of one more, which takes the source's blocks in the
order of a seeded permutation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from silverline.llm.common import checked_broadcast, materialise

BLOCKS = 1024  # blocks that a source is permuted in
_STEPS = 32


def _measure(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy in nats, and most passes over any source, of the mixture at each exponent.

    A mixture is as large as it takes to pass every source at least once.
    """
    log = F.ln("share")
    sums = []
    for number, exponent in enumerate(exponents):
        power = F.exp(log * exponent)
        sums += [F.sum(power).alias(f"all{number}"), F.sum(power * log).alias(f"logs{number}"),
                 (F.max(power / F.col("share")) / F.min(power / F.col("share"))).alias(f"passes{number}")]
    row = shares.agg(*sums).first()
    return [(math.log(row[f"all{n}"]) - exponent * row[f"logs{n}"] / row[f"all{n}"], row[f"passes{n}"])
            for n, exponent in enumerate(exponents)]


def find_exponent(shares: DataFrame, entropy: float | None = None, passes: float | None = None) -> float:
    """The exponent from 0 to 1 that meets the target entropy (as a share of the greatest
    possible one) or the limit on passes; the larger one if both are given.

    Every round measures many exponents in one aggregation and keeps the interval between
    two of them in which the target lies.
    """
    sources = shares.count()
    if not sources:
        return 1.0

    def met(measured: tuple[float, float]) -> bool:
        """Whether the mixture is still even enough; true for small exponents."""
        return entropy is not None and measured[0] >= entropy * math.log(sources)

    def over(measured: tuple[float, float]) -> bool:
        """Whether a source is repeated too often; true for small exponents."""
        return passes is not None and measured[1] > passes

    found = 0.0 if passes is not None or entropy is not None else 1.0
    for rule in ([met] if entropy is not None else []) + ([over] if passes is not None else []):
        low, high = 0.0, 1.0
        for _ in range(4):
            tried = [low + (high - low) * step / _STEPS for step in range(_STEPS + 1)]
            holds = [rule(measured) for measured in _measure(shares, tried)]
            if all(holds) or not holds[0]:
                low = high = high if all(holds) else low
                break
            first = holds.index(False)
            low, high = tried[first - 1], tried[first]
        found = max(found, high if rule is over else low)
    return found


def plan_mixture(docs: DataFrame, tokens: Column, passes: float | None = 2.0, entropy: float | None = None,
                 budget: int | None = None, seed: int = 0) -> DataFrame:
    """Per source: its share and weight, whole passes, and how far one more pass goes.

    ``docs`` needs ``source``; ``budget`` is the mixture's size in tokens, by default the
    least with which no document is left out.
    """
    blocks = materialise(docs.groupBy("source", _block(docs, seed).alias("block"))
                         .agg(F.sum(tokens).alias("tokens")), "blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    shares = materialise(sources.withColumn("share", F.col("tokens") / total), "shares")
    exponent = find_exponent(shares, entropy, passes)
    power = F.pow("share", F.lit(exponent))
    sums = shares.agg(F.sum(power).alias("all"), F.min(power / F.col("share")).alias("least")).first()
    size = budget or total * (sums["all"] or 1) / (sums["least"] or 1)
    weighted = shares.withColumn("weight", power / (sums["all"] or 1)) \
        .withColumn("budget", F.col("weight") * size) \
        .withColumn("passes", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")) \
        .withColumn("rest", F.greatest(F.col("budget") - F.col("passes") * F.col("tokens"), F.lit(0.0)))
    # The last pass takes blocks in permuted order while the rest of the budget lasts.
    order = Window.partitionBy("source").orderBy("rank", "block")
    ranked = blocks.withColumn("rank", _rank("block", "source", seed)) \
        .withColumn("before", F.sum("tokens").over(order))
    ends = ranked.join(weighted.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of"))) \
        .where("before <= rest").groupBy("source").agg(F.max("rank").alias("last_rank"))
    return weighted.join(ends.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left") \
        .select("source", "tokens", "share", "weight", "passes", "last_rank")


def _block(docs: DataFrame, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit(seed)), F.lit(BLOCKS)).cast("int")


def _rank(block: str | Column, source: str | Column, seed: int) -> Column:
    return F.xxhash64(block, source, F.lit(seed + 1))


def word_count(text: str = "text") -> Column:
    """Tokens of a document, counted as its words and one for its end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def mix_sources(docs: DataFrame, passes: float | None = 2.0, entropy: float | None = None,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """The documents of the mixture, each as often as its source's weight asks for.

    All columns stay, and ``pass_number`` (from 0; it replaces a column of that name) tells
    copies apart. By default every
    document comes once and small sources come up to ``passes`` times; with a ``budget``,
    large sources can lose documents instead. A null source is a source of its own, and a
    null text has one token.
    """
    plan = materialise(plan_mixture(docs, word_count(), passes, entropy, budget, seed), "mixture") \
        .select(F.col("source").alias("__source"), F.col("passes").alias("__passes"),
                F.col("last_rank").alias("__last_rank"))
    included = (_rank(_block(docs, seed), docs["source"], seed) <= F.col("__last_rank")).cast("int")
    copies = F.col("__passes") + F.coalesce(included, F.lit(0))
    return docs.join(checked_broadcast(plan), docs["source"].eqNullSafe(F.col("__source"))) \
        .withColumn("__copies", copies).where("__copies > 0") \
        .withColumn("pass_number", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1))) \
        .drop("__source", "__passes", "__last_rank", "__copies")
