"""Language identification by prediction by partial matching.

For each language, context trees of zero to three bytes hold what followed each context in
training. A byte's probability comes from the longest known context; the escape probability
(distinct followers over followers plus distinct followers) leads to the next shorter one,
where bytes already refused are excluded. The statistics are frozen after training, so a
text's exact code length in every language is a sum of table entries, and the language that
codes it shortest is predicted. Only contexts that occur are stored, over all 256 bytes, so
languages of rare scripts are told apart as well as others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import checked_broadcast, materialise
from silverline.llm.memory import tidy
from silverline.llm.quality import ORDER, gram_table, grams_of

UNDETERMINED = "und"
BYTES = 256
BLOCK_BYTES = 1 << 20      # text that is looked up together
TRAINING_BYTES = 32 << 20  # text that a language is learnt from
LENGTHS = 7                # classes of text length
ENOUGH = 100               # texts that a length class needs for a limit of its own
QUANTILE = 0.95            # of the bits per byte that texts of a language take
MARGIN = 1.4               # how far beyond the quantile a text may lie


class Level(NamedTuple):
    """What followed the contexts of one length."""
    grams: np.ndarray      # contexts with a byte that followed, ascending
    bits: np.ndarray       # what that byte costs
    contexts: np.ndarray   # ascending
    escapes: np.ndarray    # what it costs to go on to the next shorter context


def learn(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels from the shortest context to the longest, from n-gram counts."""
    levels: list[Level] = []
    suffixes, chances = np.zeros(1, np.uint32), np.full(1, 1 / BYTES)
    for order in range(1, ORDER + 1):
        known, at = np.unique(_last(grams, order), return_inverse=True)
        contexts, of = np.unique(known >> 8, return_inverse=True)
        seen = np.bincount(at, counts)
        total, distinct = np.bincount(of, seen), np.bincount(of)
        left = 1 - np.bincount(of, chances[np.searchsorted(suffixes, _last(known, order - 1))])
        some = distinct < BYTES  # nothing to escape to after all bytes
        escape = np.where(some, distinct, 0)
        escapes = np.zeros(len(contexts))
        escapes[some] = np.log2(left[some] * (total + escape)[some] / escape[some])
        suffixes, chances = known, seen / (total + escape)[of]
        levels.append(Level(known, -np.log2(chances), contexts, escapes))
    return levels


def code_lengths(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Bits that each n-gram's last byte costs after the others."""
    bits, left = np.zeros(len(grams)), np.arange(len(grams))
    for order, level in reversed(list(enumerate(levels, 1))):
        wanted = _last(grams[left], order)
        known, at = _find(level.grams, wanted)
        bits[left[known]] += level.bits[at[known]]
        left, wanted = left[~known], wanted[~known]
        known, at = _find(level.contexts, wanted >> 8)
        bits[left[known]] += level.escapes[at[known]]
    bits[left] += np.log2(BYTES)
    return bits


def _last(grams: np.ndarray, size: int) -> np.ndarray:
    return grams & np.uint32((1 << 8 * size) - 1)


def _find(ascending: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(ascending, wanted), len(ascending) - 1)
    return ascending[at] == wanted, at


@dataclass(frozen=True)
class LanguageModel:
    levels: dict[str, list[Level]]

    def predict(self, texts: Iterable[str | None]) -> pd.DataFrame:
        """Each text's language (``lang``), its share of belief among all languages
        (``score``) and the bits that a byte costs in it (``bits``)."""
        found: list[tuple[str, float, float | None]] = []
        block: dict[int, np.ndarray] = {}
        size = 0
        for text in texts:
            if self.levels and text and any(map(str.isalpha, text)):
                block[len(found)] = grams_of(text.lower())
                size += len(block[len(found)])
            found.append((UNDETERMINED, 0.0, None))
            if size >= BLOCK_BYTES:
                self._fill(found, block)
                block, size = {}, 0
        self._fill(found, block)
        return pd.DataFrame(found, columns=["lang", "score", "bits"])

    def _fill(self, found: list[tuple[str, float, float | None]], block: dict[int, np.ndarray]) -> None:
        if not block:
            return
        # Every distinct n-gram is looked up once for all texts of the block.
        places, distinct = pd.factorize(np.concatenate(list(block.values())))
        sizes = np.array([len(grams) for grams in block.values()])
        starts = np.cumsum(sizes) - sizes
        costs = np.array([np.add.reduceat(code_lengths(levels, distinct)[places], starts)
                          for levels in self.levels.values()])
        best, least = costs.argmin(0), costs.min(0)
        scores = 1 / np.exp2(np.maximum(least - costs, -1000)).sum(0)
        langs = list(self.levels)
        for row, lang, score, bits in zip(block, best, scores, least / sizes, strict=True):
            found[row] = langs[lang], float(score), float(bits)


def train(texts: DataFrame, most_bytes: int = TRAINING_BYTES) -> LanguageModel:
    """Learn from rows with a ``lang`` and a ``text``; other rows are passed over.

    Of each language about ``most_bytes`` of text are read, a choice by the texts' hashes. That
    bounds the model, which the driver gathers and every task holds.
    """
    known = texts.select("lang", F.lower("text").alias("text")).where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg((most_bytes / F.sum(F.octet_length("text"))).alias("share"))
    chosen = known.join(checked_broadcast(sizes), "lang") \
        .where(F.coalesce(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) < F.col("share") * (1 << 20), F.lit(False)))
    rows = gram_table(chosen, ["lang"]).toArrow().to_pandas().sort_values("gram")
    return LanguageModel({lang: learn(group["gram"].to_numpy(np.uint32), group["n"].to_numpy())
                          for lang, group in rows.groupby("lang")})


def predicted(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``bits`` (per byte) for each text.

    Texts that are null or have no letter are ``und`` with score 0 and null bits, as is
    everything if the model has seen no text. Equal code lengths go to the language first in
    the alphabet.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, bits double")
    @tidy
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts)

    return predict(text)


def identify(docs: DataFrame) -> DataFrame:
    """Predict every document's language from a model of three quarters of them.

    Learns from documents whose id has a CRC-32 (as text) that does not leave 2 modulo 4;
    the rest are ``held_out``. Returns ``doc_id``, ``held_out``, ``lang_pred`` and
    ``score``. A null id is not held out. Extra columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       predicted(docs.sparkSession, model, F.col("text")).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents whose language can be told with at least ``least_score``; all columns stay.

    A text must also read like its language: a byte may not take many more bits than is usual
    for texts of that language and a similar length. Texts are judged by what the other half
    of the texts teaches, lest they vouch for themselves. So a language that only one text is
    labelled with can't be told.
    """
    key = F.xxhash64(docs["text"])
    halves = [docs.where(docs["text"].isNotNull() & (F.pmod(key, F.lit(2)) == half)) for half in (0, 1)]
    judged = [half.select(key.alias("text_key"), "lang", _length(F.octet_length("text")).alias("length"),
                          predicted(docs.sparkSession, train(other), half["text"]).alias("found"))
              for half, other in zip(halves, reversed(halves), strict=True)]
    scores = materialise(judged[0].union(judged[1]), "language-scores")
    usual = scores.where("lang = found.lang").groupBy("lang", "length") \
        .agg(F.count(F.lit(1)).alias("texts"), F.percentile_approx("found.bits", [0.5, QUANTILE], 10_000).alias("bits"))
    limits = docs.sparkSession.createDataFrame(
        most_bits([(row["lang"], row["length"], row["texts"], *row["bits"]) for row in usual.collect()]),
        "known string, size int, most double")
    fits = (F.col("found.score") >= least_score) & (F.col("found.bits") <= F.col("most"))
    rejected = materialise(
        scores.join(F.broadcast(limits), (F.col("found.lang") == F.col("known")) & (F.col("length") == F.col("size")), "left")
        .where(~F.coalesce(fits, F.lit(False))).select("text_key").distinct(), "unidentified")
    return docs.where(docs["text"].isNotNull()) \
        .join(checked_broadcast(rejected), key == rejected["text_key"], "left_anti")


def _length(size: Column) -> Column:
    """Length classes: each spans four times the bytes of the one before; the last is open."""
    return F.least(F.floor(F.log2(F.greatest(size, F.lit(1))) / 2), F.lit(LENGTHS - 1)).cast("int")


def most_bits(usual: list[tuple[str, int, int, float, float]]) -> list[tuple[str, int, float]]:
    """The bits a byte may take, by language and length class.

    ``usual`` has language, length class, number of texts, and the median and high quantile of
    their bits. Classes with few texts take the limit of the nearest one with enough, or of the
    fullest. A quarter of the length spreads twice as much around the median.
    """
    limits = []
    for lang in sorted({row[0] for row in usual}):
        classes = [row[1:] for row in usual if row[0] == lang]
        enough = [row for row in classes if row[1] >= ENOUGH] or [max(classes, key=lambda row: row[1])]
        for length in range(LENGTHS):
            near, _, median, high = min(enough, key=lambda row: (abs(row[0] - length), row[0]))
            limits.append((lang, length, median + (high * MARGIN - median) * 2.0 ** max(0, near - length)))
    return limits
