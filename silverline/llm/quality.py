"""Quality classification by perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over bytes, one per language.
Its counts stay in tables that Spark shards by n-gram. To score documents, each block of
them asks for the n-grams it contains, a join with the counts gives their probabilities, and
the block's texts are then read against the answer. A document is rejected when its
perplexity lies outside the quantiles that trusted documents of its language and length span.
No text is judged by a model that has seen it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import checked_broadcast, materialise
from silverline.llm.memory import tidy

ORDER = 4
QUANTILES = (0.005, 0.995)
MARGIN = 1.1               # how far beyond the quantiles a perplexity may lie
BLOCK_BYTES = 16 << 20     # text that is scored together
COUNT_BYTES = 1 << 20      # text whose n-grams are counted together
LENGTHS = 7                # classes of text length
ENOUGH = 20                # trusted texts that a length class needs for a range of its own
_KEY = ["lang", "gram"]


def grams_of(text: str) -> np.ndarray:
    """The ``ORDER`` bytes up to each byte of a text, as one number each."""
    data = np.frombuffer(b"\n" * (ORDER - 1) + text.encode(), np.uint8).astype(np.uint32)
    size = len(data) - ORDER + 1
    grams = data[:size].copy()
    for at in range(1, ORDER):
        grams = grams << np.uint32(8) | data[at:at + size]
    return grams


def _counted(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of texts and their counts, for each ``COUNT_BYTES`` or so."""
    block, size = [], 0
    for text in texts:
        block.append(grams_of(text))
        size += len(block[-1])
        if size >= COUNT_BYTES:
            yield np.unique(np.concatenate(block), return_counts=True)
            block, size = [], 0
    if block:
        yield np.unique(np.concatenate(block), return_counts=True)


def gram_table(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``gram`` and ``n``, how often it occurs in the texts of each combination of ``keys``."""
    @tidy
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for values, group in batch.groupby(keys):
                for grams, n in _counted(group["text"]):
                    yield pd.DataFrame(dict(zip(keys, values, strict=True)) | {"gram": grams.astype(np.int64), "n": n})

    types = dict(texts.dtypes)
    schema = ", ".join(f"{key} {types[key]}" for key in keys) + ", gram long, n long"
    return texts.select(*keys, "text").mapInPandas(count, schema) \
        .groupBy(*keys, "gram").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame) -> DataFrame:
    """Add ``taken``: what modified Kneser-Ney takes off each count, by language."""
    times = [F.greatest(F.count_if(F.col("n") == value), F.lit(1)) for value in (1, 2, 3, 4)]
    share = times[0] / (times[0] + 2 * times[1])
    taken = [F.greatest(F.lit(0.05), F.least(F.lit(value - 0.05),
                                             value - (value + 1) * share * times[value] / times[value - 1]))
             for value in (1, 2, 3)]
    by_lang = counts.groupBy("lang").agg(F.array(*taken).alias("discounts"))
    return counts.join(by_lang, "lang") \
        .select(*_KEY, "n", F.get("discounts", F.least("n", F.lit(3)).cast("int") - 1).alias("taken"))


def probabilities(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``p``: the chance of each wanted n-gram's last byte after the others.

    ``wanted`` has distinct ``lang`` and ``gram``; ``counts`` also ``n``. What discounting
    leaves over goes to the n-gram without its first byte, whose count is the number of
    different bytes found before it.
    """
    if order == 0:
        return wanted.withColumn("p", F.lit(1 / 256))
    shorter = F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1)
    lower = probabilities(
        wanted.select("lang", shorter.alias("gram")).distinct(),
        materialise(counts.groupBy("lang", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")), "shorter-grams")
        if order > 1 else counts, order - 1)
    context = F.shiftright("gram", 8)
    seen = _discounted(counts)
    contexts = seen.groupBy("lang", context.alias("context")) \
        .agg(F.sum("n").alias("total"), F.sum("taken").alias("left_over"))
    own = F.coalesce((F.col("n") - F.col("taken")) / F.col("total"), F.lit(0.0))
    passed_on = F.coalesce(F.col("left_over") / F.col("total"), F.lit(1.0))
    return materialise(
        wanted.withColumns({"context": context, "shorter": shorter})
        .join(seen, _KEY, "left").join(contexts, ["lang", "context"], "left")
        .join(lower.withColumnRenamed("gram", "shorter"), ["lang", "shorter"])
        .select(*_KEY, (own + passed_on * F.col("p")).alias("p")), "gram-chances")


def _texts(docs: DataFrame) -> DataFrame:
    """Documents with text; no language counts as a language of its own. Equal texts are in the
    same ``half``."""
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text", _row_key(docs).alias("row_key"),
                       F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")).where("text <> ''")


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["lang"], docs["text"])


def _model(half: Column) -> Column:
    """The name of the model that judges a half of a language's texts."""
    return F.concat_ws("/", "lang", half.cast("string"))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``row_key``, ``bytes`` and ``perplexity`` (per byte) of documents
    with text.

    Each half of the texts is read with a model of the ``trusted`` ones in the other half, so
    trusted texts are as new to their model as others are.
    """
    counts = materialise(gram_table(_texts(trusted).select(_model(1 - F.col("half")).alias("lang"), "text"), ["lang"]), "gram-counts")
    texts = _texts(docs).withColumn("model", _model(F.col("half"))).drop("half")
    blocks = materialise(texts.groupBy("model").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).alias("blocks")), "blocks")
    texts = texts.join(checked_broadcast(blocks), "model") \
        .withColumn("block", F.pmod("row_key", F.col("blocks"))).drop("blocks")
    wanted = materialise(gram_table(texts, ["model", "block"]).drop("n"), "wanted-grams")
    chances = wanted.withColumnRenamed("model", "lang") \
        .join(probabilities(wanted.select(F.col("model").alias("lang"), "gram").distinct(), counts), _KEY)

    def score(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        order = known["gram"].to_numpy().argsort()
        grams, bits = known["gram"].to_numpy().astype(np.uint32)[order], -np.log2(known["p"].to_numpy())[order]
        sizes, scores = [], []
        for text in block["text"]:
            costs = bits[np.searchsorted(grams, grams_of(text))]
            sizes.append(len(costs))
            scores.append(2.0 ** costs.mean())
        return block[["doc_id", "lang", "row_key"]].assign(bytes=sizes, perplexity=scores)

    return texts.groupBy("model", "block").cogroup(chances.groupBy("lang", "block")) \
        .applyInPandas(score, "doc_id long, lang string, row_key long, bytes long, perplexity double")


def usual_range(trusted: list[tuple[str, int, int, float, float, float]], margin: float = MARGIN) -> list[tuple[str, int, float, float]]:
    """Lowest and highest perplexity to keep, by language and length class.

    ``trusted`` has language, length class, number of texts, and the low quantile, median and high
    quantile of their perplexities. Classes with few texts take the range of the nearest one with
    enough; a quarter of the length spreads twice as much around the median. The fewer the texts,
    the wider the range. A language without such a class has none.
    """
    ranges = []
    for lang in sorted({row[0] for row in trusted}):
        enough = [row[1:] for row in trusted if row[0] == lang and row[2] >= ENOUGH]
        for length in range(LENGTHS if enough else 0):
            near, texts, low, median, high = min(enough, key=lambda row: (abs(row[0] - length), row[0]))
            spread = 2.0 ** max(0, near - length) * (1 + 10 / texts)
            ranges.append((lang, length, median * (low / margin / median) ** spread, median * (high * margin / median) ** spread))
    return ranges


def classify(docs: DataFrame, trusted_ids: DataFrame, quantiles: tuple[float, float] = QUANTILES,
             margin: float = MARGIN) -> DataFrame:
    """Perplexity, limits (``low``, ``high``) and verdict (``kept``) of every document with text.

    ``trusted_ids`` has the ``doc_id`` of the documents to learn from. The limits are the
    ``quantiles`` of trusted documents of the same language and length, widened by
    ``margin``; lengths with few of them borrow from others, and documents of languages with few
    are kept. Repeated rows are judged one by one, and a null language is one of its own. Extra
    columns are ignored.
    """
    ids = checked_broadcast(trusted_ids.select("doc_id").distinct())
    scores = materialise(perplexities(docs, docs.join(ids, "doc_id", "left_semi")), "perplexities")
    # Perplexities of short texts spread more; all texts from 4096 bytes on are alike.
    scores = scores.withColumn("length", F.least(F.floor(F.log2("bytes") / 2), F.lit(LENGTHS - 1)).cast("int"))
    usual = scores.join(ids, "doc_id", "left_semi").groupBy("lang", "length").agg(
        F.count(F.lit(1)).alias("texts"), F.percentile_approx("perplexity", [quantiles[0], 0.5, quantiles[1]], 10_000).alias("range"))
    limits = docs.sparkSession.createDataFrame(
        usual_range([(row["lang"], row["length"], row["texts"], *row["range"]) for row in usual.collect()], margin),
        "lang string, length int, low double, high double")
    return scores.join(F.broadcast(limits), ["lang", "length"], "left").select(
        "doc_id", "lang", "row_key", "perplexity", "low", "high",
        F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(True)).alias("kept"))


def keep_good(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The documents with text that ``classify`` keeps, with all their columns."""
    rejected = materialise(classify(docs, trusted_ids).where("not kept").select("row_key"), "rejected")
    return docs.where("text <> ''") \
        .join(checked_broadcast(rejected), _row_key(docs) == rejected["row_key"], "left_anti")


def trusted_labels(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
