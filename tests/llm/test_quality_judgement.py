"""Quality judgement against a brute-force model, and on good texts it hasn't seen.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from silverline.llm import quality, simhash

ORDER = quality.ORDER


def _prose(seed: int, words: int) -> str:
    """Words of random syllables, so that no two texts are alike."""
    choice = random.Random(seed)
    return " ".join("".join(choice.choices("ka lo mi re su ta ve no pi du".split(), k=choice.randint(1, 3))) for _ in range(words))


def _brute_force(trusted: list[str]):
    """The chance of a byte after others, by interpolated modified Kneser-Ney, from plain counts."""
    levels = [Counter(gram for text in trusted for gram in _grams(text))]
    while len(levels) < ORDER:  # shorter n-grams count by the different bytes before them
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    rules = []
    for counts in levels:
        times = [max(1, sum(n == value for n in counts.values())) for value in (1, 2, 3, 4)]
        share = times[0] / (times[0] + 2 * times[1])
        taken = [max(0.05, min(v - 0.05, v - (v + 1) * share * times[v] / times[v - 1])) for v in (1, 2, 3)]
        followers = defaultdict(list)
        for gram, n in counts.items():
            followers[gram[:-1]].append(n)
        rules.append((counts, taken, followers))

    def chance(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        counts, taken, followers = rules[ORDER - len(gram)]
        lower, after = chance(gram[1:]), followers.get(gram[:-1])
        if not after:
            return lower
        own = counts[gram] - taken[min(counts[gram], 3) - 1] if counts[gram] else 0
        return (own + sum(taken[min(n, 3) - 1] for n in after) * lower) / sum(after)

    return chance


def _grams(text: str) -> list[bytes]:
    data = b"\n" * (ORDER - 1) + text.encode()
    return [data[at:at + ORDER] for at in range(len(data) - ORDER + 1)]


def test_perplexity_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_BYTES", 500)
    monkeypatch.setattr(quality, "COUNT_BYTES", 50)
    rows = [(n, _prose(n, 4 + n), "en") for n in range(24)] + [(50, "é x", "en"), (51, "unlearnt", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    half = {row[0]: row[1] for row in docs.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(2))).collect()}
    trusted = [row for row in rows if row[0] < 16]
    chances = [_brute_force([text for doc_id, text, _ in trusted if half[doc_id] != side]) for side in (0, 1)]
    got = {row["doc_id"]: row for row in quality.perplexities(docs, docs.where("doc_id < 16")).collect()}
    assert got[51]["perplexity"] == pytest.approx(256)
    for doc_id, text, _ in rows[:-1]:
        grams = _grams(text)
        bits = -sum(math.log2(chances[half[doc_id]](gram)) for gram in grams) / len(grams)
        assert (got[doc_id]["bytes"], got[doc_id]["perplexity"]) == (len(grams), pytest.approx(2 ** bits))


def test_unseen_good_texts_are_kept_like_trusted_ones(spark):
    docs = spark.createDataFrame([(n, _prose(n, 10 + n % 40), "en") for n in range(1600)], "doc_id long, text string, lang string")
    judged = quality.classify(docs, docs.where("doc_id < 800"), quantiles=(0.05, 0.95), margin=1.0)
    rejected = {row["seen"]: row["share"] for row in judged.groupBy((F.col("doc_id") < 800).alias("seen")).agg(
        F.avg((~F.col("kept")).cast("int")).alias("share")).collect()}
    assert rejected[True] == pytest.approx(0.1, abs=0.03) and rejected[False] == pytest.approx(0.1, abs=0.04)


def test_few_trusted_texts_borrow_or_judge_nothing():
    ranges = {(lang, length): limits for lang, length, *limits in quality.usual_range(
        [("en", 4, 10 ** 9, 8.0, 10.0, 12.5), ("en", 2, 3, 1.0, 1.0, 1.0), ("fr", 5, 1, 2.0, 2.0, 2.0)], margin=1.0)}
    assert ranges["en", 6] == pytest.approx([8.0, 12.5]) and ranges["en", 3] == pytest.approx([6.4, 15.625])
    assert not any(lang == "fr" for lang, _ in ranges)
    assert quality.usual_range([("en", 6, 20, 8.0, 10.0, 12.5)], margin=1.0)[-1][2] < 7.5


def test_copies_without_id_go(spark):
    rows = [(7, _prose(1, 30)), (None, _prose(1, 30)), (None, _prose(1, 30)), (None, _prose(2, 30)), (None, _prose(2, 30)), (8, None), (None, None)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, number int")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(((row["doc_id"], row["text"]) for row in kept.collect()), key=str) == sorted([rows[0], rows[3], rows[5]], key=str)
