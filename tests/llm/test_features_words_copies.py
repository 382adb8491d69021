"""Importance resampling, spelling variants and exact duplicates against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from silverline.llm import exact, resampling, spelling
from silverline.llm.exact import ExactDuplicates

SCHEMA = "doc_id long, text string, score string, n int, digest string, file int"
SYLLABLES = "ka lo mi ré su ta ve no pi du".split()


def _prose(words: int, seed: int) -> str:
    choice = random.Random(seed)
    return " ".join("".join(choice.choices(SYLLABLES, k=choice.randint(1, 4))) + choice.choice(["", ",", ".", " -", "'s"])
                    for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, then odd rows; some columns have the names of internal ones."""
    rows = [(n, _prose(5 + 3 * n, n)) for n in range(60)]
    rows += [(100, None), (101, ""), (102, " \n\t%%"), (None, "Ta TA ta"), (None, None), (103, _prose(40, 3)), (103, _prose(40, 3)),
             (104, _prose(40, 3).upper()), (105, _prose(20_000, 9)), (106, "日本語 Éa éa 12a\x1cb"), (107, "x" * 5_000)]
    return spark.createDataFrame([(*row, "s", 1, "d", 2) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _buckets(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    return sorted(zlib.crc32(" ".join(words[at:at + size]).encode()) % resampling.BUCKETS
                  for size in (1, 2, 3) for at in range(len(words) - size + 1))


@pytest.mark.parametrize("block", [resampling.BLOCK_BYTES, 1000, 50])
def test_features_do_not_depend_on_blocks(docs, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
    texts = [row["text"] for row in docs.collect() if len(row["text"] or "") < 6000]
    _, hashed = resampling.hash_features(texts, resampling._Words())
    assert [sorted(np.frombuffer(data, "<u2").tolist()) for data in hashed] == list(map(_buckets, texts))


def test_resampling_matches_brute_force(spark, docs):
    target = spark.createDataFrame([(_prose(50, 3),), (None,), (_prose(9, 4),)], "text string")
    corpus = [(row["doc_id"], row["text"]) for row in docs.collect()]
    held, wanted = (Counter(bucket for text in texts for bucket in _buckets(text))
                    for texts in ([text for _, text in corpus], [_prose(50, 3), None, _prose(9, 4)]))
    all_held, all_wanted = held.total() + resampling.BUCKETS, wanted.total() + resampling.BUCKETS
    expected = []
    for doc_id, text in corpus:
        found = _buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_held / ((held[b] + 1) * all_wanted))) for b in found)
        noise = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))
        words = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text)))
        expected.append([doc_id, len(found), weight, score, words])
    long_enough = sorted((row for row in expected if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    drawn = {id(row): place for place, row in enumerate(long_enough[:len(long_enough) * 30 // 100], 1)}
    assert drawn
    got = resampling.resample(docs, target, percent=30).collect()
    assert Counter(map(tuple, got)) == Counter((*row[:4], drawn.get(id(row))) for row in expected)


def test_resampling_empty_tables(docs, none):
    assert resampling.resample(none, docs).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()


def _near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:at] + b[at + 1:] == a for at in range(len(b)))


@pytest.mark.parametrize("block", [spelling.BLOCK, 3])
def test_variants_match_brute_force(spark, docs, none, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    variants = ["kalomi"] * 150 + ["kalmi"] * 9 + ["kalomii"] * 30 + ["kalomié"] * 6 + ["kalomiéé", "aaaaaa", "aaaaaaa"] * 5 + ["Kalomi"] * 3
    everything = docs.select("text").union(spark.createDataFrame([(word,) for word in variants], "text string"))
    counts = Counter(word for row in everything.collect() for word in re.findall("[A-Za-zÀ-ÿ]+", _lower(row["text"])))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 5}
    near = {word: [other for other in counts if other != word and _near(word, other)] for word in counts}
    best = {word: min(others, key=lambda x: (-counts[x], x)) for word, others in near.items() if others}
    forms = {word: other for word, other in best.items() if counts[other] >= 5 * counts[word]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    assert len({root(word) for word in forms}) < len(forms)
    got = {tuple(row) for row in spelling.group_variants(everything, shortest=5).collect()}
    assert got == {(word, forms.get(word), root(word), n, len(near[word]), counts.get(forms.get(word))) for word, n in counts.items()}
    assert spelling.group_variants(none).count() == 0


def _groups(rows: list) -> Counter:
    """The result by brute force; null ids count as the smallest."""
    groups = defaultdict(list)
    for row in rows:
        groups[_lower(row["text"])].append(row["doc_id"])
    found = Counter()
    for text, ids in groups.items():
        keep = max(ids, key=lambda x: (x is not None, x or 0))
        found.update((doc_id, keep, len(ids), text) for doc_id in ids)
    return found


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.substring(text, F.lit(1), F.lit(1))])
def test_exact_duplicates_over_several_runs(spark, docs, scratch_dir, digest):
    source, known = f"{scratch_dir}/docs", f"{scratch_dir}/known"
    halves = [docs.where("coalesce(doc_id, 1) % 2 = 1"), docs.where("coalesce(doc_id, 1) % 2 = 0")]
    for half in [*halves, None]:
        if half is not None:
            half.repartition(3).write.mode("append").parquet(source)
        duplicates = ExactDuplicates(spark, source, known, digest)
        duplicates.update(files_per_batch=2)
        rows = duplicates.documents().collect()
        texts = spark.read.parquet(source).collect()
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) \
            == Counter(row[:3] for row in _groups(texts).elements())
        assert sum(r["kept"] for r in rows) == len({_lower(row["text"]) for row in texts})
        assert all(r["doc_id"] == r["keep_id"] for r in rows if r["kept"])


def test_exact_duplicates_of_nothing(spark, none, scratch_dir):
    none.write.parquet(f"{scratch_dir}/docs")
    duplicates = ExactDuplicates(spark, f"{scratch_dir}/docs", f"{scratch_dir}/known")
    duplicates.update()
    assert duplicates.documents().count() == 0
