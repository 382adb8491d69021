"""Resample a corpus towards a target distribution by importance weights.

Texts are described by their runs of one to three words, hashed into buckets. A bucket's gain
is how much more often the target texts fall into it than the corpus does; a document's weight
sums the gains of its features. With Gumbel noise added, the documents with the highest scores
are a sample drawn without replacement in proportion to the exponentiated weights.

Words come from an untrained regular-expression split of the tokenizers library over texts with
A-Z lower-cased, together with their offsets. A word never holds a
blank, so each distinct stretch between two blanks is split once a task. Features are windows
over pairs of those offsets; their hashes are put together from those of their words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from silverline.llm.common import materialise, number_rows

BUCKETS = 10_000
LONGEST = 3                # words in a feature
BLOCK_BYTES = 1 << 20      # text that is split together
KNOWN = 300_000            # distinct stretches that a task remembers
# Digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@lru_cache(maxsize=4096)
def _advance(size: int) -> np.ndarray:
    """What ``size`` more bytes do to a CRC-32, by each byte of it. CRC-32 is linear, so the
    table of a byte is made up of what happens to its bits."""
    zeros = bytes(size)
    bits = [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]
    table = np.zeros((4, 256), np.uint32)
    for bit, moved in enumerate(bits):
        row, low = table[bit // 8], 1 << bit % 8
        row[low:2 * low] = row[:low] ^ np.uint32(moved)
    return table


class _Numbers(dict):
    """Numbers for keys in the order in which they first come up; ``new`` lists them until read."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, key: bytes | int) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class _Words:
    """The words of all stretches met so far, ready to be appended to features."""

    def __init__(self) -> None:
        self.split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        self.stretches, self.sizes = _Numbers(), _Numbers()
        self.first = self.held = np.zeros(0, np.int64)            # by stretch: its words
        self.alone = self.after = np.zeros(0, np.uint32)          # by word: CRC-32, also with a blank before it
        self.size = np.zeros(0, np.int64)                         # by word: row of ``tables``
        self.tables = np.zeros((0, 256), np.uint32)               # four rows a size

    def read(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of the pieces, in order, and the piece it stands in."""
        parts = [piece.split() for piece in pieces]
        piece = np.repeat(np.arange(len(pieces)), [len(part) for part in parts])
        numbers = np.fromiter(map(self.stretches.__getitem__, chain.from_iterable(parts)), np.int64, len(piece))
        if self.stretches.new:
            self._learn(self.stretches.new)
            self.stretches.new = []
        held = self.held[numbers]
        words = np.arange(held.sum()) + np.repeat(self.first[numbers] - np.cumsum(held) + held, held)
        return words, np.repeat(piece, held)

    def _learn(self, stretches: list[bytes]) -> None:
        found = self.split.pre_tokenize_str(b" ".join(stretches).decode())
        ends = np.cumsum([len(stretch.decode()) + 1 for stretch in stretches])
        held = np.bincount(np.searchsorted(ends, [start for _, (start, _) in found], "right"), minlength=len(stretches))
        words = [word.encode() for word, _ in found]
        sizes = [self.sizes[len(word) + 1] for word in words]
        self.first = np.append(self.first, len(self.alone) + np.cumsum(held) - held)
        self.held = np.append(self.held, held)
        self.alone = np.append(self.alone, np.fromiter(map(zlib.crc32, words), np.uint32, len(words)))
        self.after = np.append(self.after, np.fromiter((zlib.crc32(b" " + word) for word in words), np.uint32, len(words)))
        self.size = np.append(self.size, np.array(sizes, np.int64))
        self.tables = np.concatenate([self.tables, *map(_advance, self.sizes.new)])
        self.sizes.new = []

    def append(self, features: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The CRC-32 of each feature with a blank and a word behind it."""
        table, found = 4 * self.size[words], self.after[words]
        for byte in range(4):
            found ^= self.tables[table + byte, features >> np.uint32(8 * byte) & np.uint32(255)]
        return found


def _blocks(texts: list[str | None]) -> Iterator[list[tuple[int, bytes]]]:
    """Texts with A-Z lower-cased and their numbers, in blocks. Long texts are cut at blanks."""
    block, size = [], 0
    for number, text in enumerate(texts):
        data, start = (text or "").encode().lower(), 0
        while start < len(data):
            end = data.find(b" ", start + BLOCK_BYTES)
            end = len(data) if end < 0 else end
            block.append((number, data[start:end]))
            size += end - start
            start = end
            if size >= BLOCK_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def hash_features(texts: list[str | None], known: _Words, buckets: int = BUCKETS) -> tuple[list[int], list[bytes]]:
    """The number of words in each text, and the buckets of its features as 16-bit numbers."""
    sizes, hashed = [0] * len(texts), [b""] * len(texts)
    words = text = np.zeros(0, np.int64)
    for block in _blocks(texts):
        found, piece = known.read([data for _, data in block])
        old = len(words)  # words of the block before, for features that begin there
        words, text = np.append(words, found), np.append(text, np.array([number for number, _ in block])[piece])
        features, owners, parts = known.alone[words], [], []
        for length in range(1, LONGEST + 1):
            if length > 1:
                features = known.append(features[:-1], words[length - 1:])
            last = np.arange(max(length - 1, old), len(words))
            last = last[text[last - length + 1] == text[last]]
            owners.append(text[last])
            parts.append((features[last - length + 1] % np.uint32(buckets)).astype("<u2"))
        present, counts = np.unique(owners[0], return_counts=True)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        data = np.concatenate(parts)[order]
        ends = np.searchsorted(owner[order], present, "right")
        for number, count, start, end in zip(present, counts, [0, *ends], ends, strict=False):
            sizes[number] += int(count)
            hashed[number] += data[start:end].tobytes()
        words, text = words[1 - LONGEST:], text[1 - LONGEST:]
    return sizes, hashed


def featurize(docs: DataFrame, columns: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``columns`` of every document, its ``n_words``, and ``features``: the bucket of each
    feature, in two bytes."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must fit into two bytes")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            sizes, hashed = hash_features(batch.column("text").to_pylist(), known, buckets)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array(sizes, pa.int64()), pa.array(hashed, pa.binary())],
                names=[*columns, "n_words", "features"])
            if len(known.stretches) > KNOWN:
                known = _Words()

    types = dict(docs.dtypes)
    schema = "".join(f"{column} {types[column]}, " for column in columns) + "n_words long, features binary"
    return docs.select(*columns, "text").mapInArrow(read, schema)


def histogram(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket. Every task adds up its own documents, so it
    shuffles one row a bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_all_features(batch), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in featured.select("features").mapInArrow(count, "bucket long, n long") \
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def _all_features(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("features").to_pylist()), "<u2")


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat by which each bucket is likelier in the target, rounded down.
    Every bucket counts once more than it occurs."""
    ratio = (target + 1.0) * (corpus.sum() + float(len(corpus))) / ((corpus + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(featured: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains, of
    every document."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pc.fill_null(pc.divide(pc.binary_length(batch.column("features")), 2), 0).to_numpy().astype(np.int64)
            sums = np.append(0, np.cumsum(gain[_all_features(batch)]))
            ends = np.cumsum(numbers)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(numbers), pa.array(sums[ends] - sums[ends - numbers])],
                names=["doc_id", "n_words", "n_features", "weight"])

    return featured.select(F.col("doc_id").cast("long"), "n_words", "features") \
        .mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the document's id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / F.lit(4294967296.0))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS) -> DataFrame:
    """Score every document and draw ``percent`` of those with at least ``least_words`` words.

    ``target`` has texts (``text``) of the wanted kind. Returns ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank``: 1 for the highest score drawn, null for documents that
    aren't drawn. Ties go to the smaller id; rows without an id come first among them and share
    one noise, as do repeated ids. Null and empty texts have no features and weight 0. Without
    any target text all documents of equal length are about equally likely. Extra columns are
    ignored.
    """
    featured = materialise(featurize(docs, ["doc_id"], buckets), "features")
    gain = gains(histogram(featured, buckets), histogram(featurize(target, [], buckets), buckets))
    scored = materialise(weigh(featured, gain).withColumn("score", F.col("weight") + _noise(seed)), "scores")
    long_enough = scored.where(F.col("n_words") >= least_words).withColumn("__order", -F.col("score"))
    ranked, count = number_rows(long_enough, "__order", "__place", ["doc_id"])
    drawn = F.when(F.col("__place") < percent * count // 100, F.col("__place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, drawn.cast("long").alias("rank")).union(
        scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))
