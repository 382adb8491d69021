"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors modulo 2**32 per lane. The sum does not depend on paragraph order, and
adding or subtracting a paragraph's vector inserts or deletes it without reading the rest.

A vector has two parts. The first 16 lanes are a cryptographic hash of the paragraph, for
equality. The other 128 lanes scatter the paragraph's three-word runs with random signs;
the cosine of two documents' sums there estimates how much text they share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import range_buckets

EQUAL_LANES = 16
LIKENESS_LANES = 128
_WORDS_REMEMBERED = 500_000


class _WordHashes(dict):
    """64-bit hash of each word, remembered; forgets everything when it grows too large."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _WORDS_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode())
        return value


_word_hashes = _WordHashes()
_BREAK = 0  # stands for the end of a paragraph in the row of word hashes


def fingerprint(text: str | None) -> np.ndarray:
    """The fingerprint of a text: the sum of its paragraphs' vectors (null counts as empty).

    Paragraphs are separated by line breaks; an empty text is one empty paragraph.
    """
    text = text or ""
    digests = b"".join([blake2b(part.encode()).digest()
                        for part in text.split("\n")])
    equal = np.frombuffer(digests, np.uint32).reshape(-1, EQUAL_LANES).sum(0, dtype=np.uint32)
    words = text.replace("\n", " \n \n ").split(" ")
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    hashes = hashes[hashes != _word_hashes[""]]
    hashes[hashes == _word_hashes["\n"]] = _BREAK
    hashes = np.concatenate([hashes, np.zeros(2, np.uint64)])
    runs = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) \
        + hashes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:] * np.uint64(0x165667B19E3779F9)
    runs = runs[hashes[:-2] != _BREAK]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    lanes = (runs >> np.uint64(57)).astype(np.int64)
    signs = 1.0 - 2.0 * ((runs >> np.uint64(56)) & np.uint64(1)).astype(np.float64)
    likeness = np.bincount(lanes, signs, LIKENESS_LANES).astype(np.int64).astype(np.uint32)
    return np.concatenate([equal, likeness])


def insert(total: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The fingerprint after inserting the paragraphs that ``part`` fingerprints."""
    return total + part


def delete(total: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The fingerprint after deleting the paragraphs that ``part`` fingerprints."""
    return total - part


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two fingerprinted texts are, from 0 to 1; equal fingerprints give 1."""
    if np.array_equal(a, b):
        return 1.0
    x = a[EQUAL_LANES:].astype(np.int32).astype(np.float64)
    y = b[EQUAL_LANES:].astype(np.int32).astype(np.float64)
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(max(x @ y / size, 0.0), 1.0)) if size else 0.0


def encode(value: np.ndarray) -> str:
    return base64.b64encode(value.tobytes()).decode("ascii")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and measure how alike they are.

    The edited copy has its last third replaced by the beginning of the next document in
    descending ``doc_id``; after the last comes the first. Null texts count as empty.
    Repeated ids follow each other in text order, null ids come last, and extra columns
    are ignored. Documents are dealt to tasks by id range; each range also gets the first
    document of the range that follows, so every text is shuffled about once.
    """
    rows = range_buckets(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                         "doc_id", "range")
    # The first document of each range; at most one row per range reaches the driver.
    first_ids = {row["range"]: row["first"] for row in
                 rows.groupBy("range").agg(F.max("doc_id").alias("first")).collect()}
    order = sorted(first_ids, reverse=True)
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    if not order:
        return docs.sparkSession.createDataFrame([], schema)
    previous = {number: order[i - 1] for i, number in enumerate(order)}
    spark = docs.sparkSession
    heads = rows.join(F.broadcast(spark.createDataFrame(
        [(number, first_ids[number]) for number in order], "range int, first long")), "range") \
        .where(F.col("doc_id").eqNullSafe(F.col("first"))) \
        .groupBy("range").agg(F.min("text").alias("text"), F.first("first").alias("doc_id"))
    heads = heads.join(F.broadcast(spark.createDataFrame(
        list(previous.items()), "range int, before int")), "range") \
        .select(F.col("before").alias("range"), "doc_id", "text", F.lit(True).alias("follows"))
    dealt = rows.select("range", "doc_id", "text", F.lit(False).alias("follows")).unionByName(heads)
    dealt = dealt.repartition("range").sortWithinPartitions(
        "range", "follows", F.desc_nulls_last("doc_id"), "text")
    return dealt.mapInArrow(_compare_neighbours, schema)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come range by range, each range closed by the document that follows it."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                        ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                        ("near_next", pa.float64())])
    waiting = None
    for batch in batches:
        out = []
        for doc_id, text, follows in zip(*(batch.column(name).to_pylist()
                                           for name in ("doc_id", "text", "follows")), strict=True):
            own = fingerprint(text)
            if waiting is not None:
                out.append(_compared(*waiting, text, own))
            waiting = None if follows else (doc_id, text, own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in
             zip(zip(*out, strict=True) if out else [[]] * len(schema), schema, strict=True)],
            schema=schema)


def _compared(doc_id: int | None, text: str, own: np.ndarray, next_text: str,
              next_print: np.ndarray) -> tuple:
    third = len(text) // 3
    edited = text[:len(text) - third] + next_text[:third]
    changed = fingerprint(edited)
    return (doc_id, len(text), sha256(edited.encode()).hexdigest(), encode(own), encode(changed),
            likeness(own, changed), likeness(own, next_print))
