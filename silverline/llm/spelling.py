"""Group the spelling variants of a corpus's words.

Two words are near when one code point was inserted, deleted or replaced between them. That is
so exactly if their common prefix and suffix together reach the longer word's length less one.
Hence either the first half of the two words is the same or the last half is, and words are only
compared with those that share a half. Each such group is cut into blocks; a tile compares two
blocks at once, as padded matrices of code points.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import materialise, shuffle_partitions

WORD = "[A-Za-zÀ-ÿ]+"
BLOCK = 1024               # words in a block


def count_words(texts: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs in the rows' ``text`` with A-Z lower-cased, of words
    with at least ``shortest`` letters and ``least`` occurrences."""
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    # Counting before lower-casing leaves few words to lower-case.
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _halves(longer: Column) -> list[Column]:
    """The halves of a word under which it meets words that it is near to, if ``longer`` is the
    longer one's length."""
    half = F.floor(longer / 2).cast("int")
    return [F.struct(longer.alias("longer"), F.lit(True).alias("prefix"), F.substring("word", F.lit(1), half).alias("half")),
            F.struct(longer.alias("longer"), F.lit(False).alias("prefix"), F.right("word", longer - half).alias("half"))]


def _tiles(vocabulary: DataFrame) -> DataFrame:
    """Pairs of blocks of words that share a half, one row each.

    A group of many blocks has its words in as many tiles, so no task holds more than two blocks.
    """
    length = F.length("word")
    grouped = vocabulary.select("word", "n", F.explode(F.array(*_halves(length), *_halves(length + 1))).alias("group"))
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    blocked = grouped.join(sizes, "group").withColumns(
        {"block": F.pmod(F.xxhash64("word"), blocks).cast("int"), "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    pair = F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    return blocked.groupBy("group", pair.alias("pair")).agg(
        *(F.collect_list(column).alias(column) for column in ("word", "n", "block"))) \
        .select("group.longer", "group.prefix", "pair.a", "pair.b", "word", "n", "block") \
        .repartition(shuffle_partitions(vocabulary.sparkSession))


def near_words(a: np.ndarray, b: np.ndarray, longer: int, prefix: bool) -> np.ndarray:
    """Whether each word of ``a`` is near each of ``b`` (as a matrix).

    Only pairs whose longer word has ``longer`` letters count, and of these the ones that share
    the first half (``prefix``) or, if not that, the last.
    """
    def common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Length of the common start of each two words."""
        left, right = (np.ascontiguousarray(words.astype(f"U{longer}")).view(np.uint32).reshape(len(words), longer)
                       for words in (left, right))
        same, length = np.ones((len(left), len(right)), bool), np.zeros((len(left), len(right)), np.int32)
        for place in range(longer):
            same &= left[:, place, None] == right[None, :, place]
            length += same
        return length

    start = common(a, b)
    end = common(*(np.array([word[::-1] for word in words], str) for words in (a, b)))
    longest = np.maximum(np.char.str_len(a)[:, None], np.char.str_len(b)[None, :])
    return (start + end >= longer - 1) & (longest == longer) & (a[:, None] != b[None, :]) \
        & ((start >= longer // 2) == prefix)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile with near ones there: their number and the most frequent one."""
    for batch in batches:
        found: list[tuple] = []
        for tile in batch.to_pylist():
            # Most frequent words first, so that the first near one is the one to report.
            members = sorted(zip(tile["n"], tile["word"], tile["block"], strict=True), key=lambda x: (-x[0], x[1]))
            sides = [[(word, n) for n, word, block in members if block == tile[side]] for side in "ab"]
            if not all(sides):
                continue
            a, b = (np.array([word for word, _ in side], str) for side in sides)
            near = near_words(a, b, tile["longer"], tile["prefix"])
            for matrix, of, to in [(near, *sides), (near.T, *reversed(sides))][:1 + (tile["a"] != tile["b"])]:
                numbers, best = matrix.sum(1), matrix.argmax(1)
                found += [(of[row][0], int(numbers[row]), to[best[row]][1], to[best[row]][0]) for row in np.flatnonzero(numbers)]
        columns = zip(*found, strict=True) if found else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
            names=["word", "near", "best_n", "best"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the end (``root``); every round doubles the steps."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialise(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")


def group_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The usual spelling of every frequent word in the documents' ``text``.

    A word's ``form`` is the most frequent word near it (ties: the first in code-point order) if
    that occurs at least ``times`` as often, else null. ``root`` is where following forms ends.
    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (words near it) and
    ``form_n``. Null and empty texts have no words, repeated rows count again, and extra columns
    are ignored.
    """
    vocabulary = materialise(count_words(docs, shortest, least), "vocabulary")
    near = _tiles(vocabulary).mapInArrow(_compare, "word string, near long, best_n long, best string") \
        .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best")).alias("best"))
    usual = -F.col("best.minus_n") >= times * F.col("n")
    formed = materialise(vocabulary.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")), "forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
