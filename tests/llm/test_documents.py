"""Corpus operators on documents, against brute force, round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import string
from hashlib import sha256
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silverline.llm import fingerprints, language, licenses, mixing, packing, quality, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, count int, range int"
WORDS = {"en": "the of and to in is that it was for on are with as his they at be this from".split(),
         "fr": "le la les des une est pour dans que qui sur pas avec son plus être mais nous vous leur".split()}


def _prose(lang: str, words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose in two languages, then odd rows; some columns have the names of internal ones."""
    rows = [(n, _prose(lang, 20 + n, n), lang, f"s{n % 3}") for n in range(120)
            for lang in [("en", "fr")[n % 2]]]
    rows += [(200, None, "en", "s0"), (201, "", "fr", None), (202, " \n\t ", None, "s1"), (None, "the of and", "en", "s0"),
             (203, _prose("en", 30, 0), "en", "s0"), (203, _prose("en", 30, 0), "en", "s0"), (None, None, None, None),
             (204, "12 345 !?", "en", "s9"), (205, _prose("en", 30_000, 5), "en", "s0"), (206, "日本語 😀\x1c x", "ja", "s0")]
    return spark.createDataFrame([(*row, 0, "x", 1, 2) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_gram_chances_sum_to_one(spark):
    texts = spark.createDataFrame([("en", _prose("en", 300, 1))], "lang string, text string")
    counts = quality.gram_table(texts, ["lang"])
    contexts = [int.from_bytes(b"the"), int.from_bytes(b" of"), int.from_bytes(b"xyz")]
    wanted = spark.createDataFrame([("en", context << 8 | last) for context in contexts for last in range(256)],
                                   "lang string, gram long")
    sums = quality.probabilities(wanted, counts).groupBy(F.shiftright("gram", 8)).agg(F.sum("p").alias("p")).collect()
    assert [row["p"] for row in sums] == pytest.approx([1.0] * 3)


def test_quality_rejects_junk_and_keeps_prose(spark, docs, none):
    junk = spark.createDataFrame([(900, "QX#9 ~~ ZZ@@ %%% " * 9, "en"), (901, _prose("en", 60, 77), "en")],
                                 "doc_id long, text string, lang string")
    everything = docs.unionByName(junk, allowMissingColumns=True)
    trusted = docs.where("doc_id < 120")
    kept = quality.keep_good(everything, trusted)
    ids = {row["doc_id"] for row in kept.collect()}
    assert kept.columns == docs.columns
    assert ids >= {901, *range(120)} and not ids & {900, 200, 201}
    assert quality.keep_good(none, trusted).count() == 0
    assert quality.keep_good(docs.where("doc_id < 3"), none).count() == 3  # nothing to judge by


def test_packing_keeps_every_token(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).collect()
    sequences: dict[int, list] = {}
    texts: dict[int, list] = {}
    for piece in pieces:
        size = len(piece["ids"]) // 4
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], size))
        texts.setdefault(piece["doc_id"], []).append((piece["start"], piece["ids"]))
    for members in sequences.values():
        members.sort()
        assert members[0][0] == 0 and sum(members[-1]) <= packing.CAPACITY
        assert all(a + size == b for (a, size), (b, _) in pairwise(members))
    tokenizer = Tokenizer.from_file(path)
    for row in docs.where("doc_id is not null and doc_id <> 203").collect():
        ids = np.frombuffer(b"".join(part for _, part in sorted(texts[row["doc_id"]])), "<u4").tolist()
        assert ids == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
    assert packing.pack_documents(none, path).count() == 0


def test_chunks_are_tokenised_as_in_their_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: white space beyond ASCII, loose accents, a special token's name, no text.
    texts = ["It's a caf\u00e9, isn't it? " * 3, "\u00a0 \u2003x \u0301e e\u0301 \u00a0y", "a<|endoftext|>b \x00 \x1f c",
             "\U0001f600\U0001f600 12345 \u0130stanbul \ufb01n \u1100\u1161", None, ""]
    words = [f"word{n}x" for n in range(300)]
    encode = packing.ChunkTokenizer(path, 2)
    calls = []
    whole = encode._tokenizer
    encode._tokenizer = SimpleNamespace(
        encode_batch=lambda given, **how: calls.extend(given) or whole.encode_batch(given, **how),
        encode_batch_fast=lambda given, **how: calls.extend(given) or whole.encode_batch_fast(given, **how))
    found = encode(pa.array([*texts, " ".join(words)]))
    for text, ids in zip([*texts, " ".join(words)], found, strict=True):
        assert ids.tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    assert len(calls) < 100  # not one by one


def test_windows_are_added_until_all_fit():
    lengths = [60] * 5  # two fit in a window of 120, three windows are needed
    windows = packing.fill_windows(lengths, 100)
    assert sorted(piece for window in windows for piece in window) == list(range(5)) and len(windows) == 5
    assert packing.fill_windows([], 100) == []
    sums = [sum(part) for part in ([n for n in window] for window in packing.balance([8, 7, 6, 5, 4], 2))]
    assert len(sums) == 2


def test_simhash_classes_match_brute_force(docs, none):
    copies = docs.where("doc_id < 20").withColumn("doc_id", F.col("doc_id") + 1000)
    everything = docs.union(copies)
    rows = everything.select("doc_id", "text").collect()
    prints = [simhash.simhash(row["text"]) for row in rows]
    classes = list(range(len(rows)))

    def root(at: int) -> int:
        while classes[at] != at:
            at = classes[at]
        return at

    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                classes[root(a)] = root(b)
    smallest: dict[int, int] = {}
    for at, row in enumerate(rows):
        if row["doc_id"] is not None:
            smallest[root(at)] = min(smallest.get(root(at), row["doc_id"]), row["doc_id"])
    wanted = sorted(((row["doc_id"], f"{prints[at]:016x}", smallest.get(root(at))) for at, row in enumerate(rows)), key=str)
    found = simhash.near_duplicates(everything)
    assert sorted(map(tuple, found.collect()), key=str) == wanted
    firsts = {row["doc_id"] for row in simhash.keep_first(everything).collect()}
    assert firsts - {None} == {doc_id for doc_id, _, first in wanted if doc_id is not None and doc_id == first}
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_close_pairs_match_brute_force(bits):
    draw = np.random.default_rng(bits)
    prints = np.unique(np.concatenate([draw.integers(0, 2**64, 30, np.uint64, False)] + [
        np.uint64(77) ^ (np.uint64(1) << draw.integers(0, 64, 40, np.uint64))]))
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    groups = np.ones(len(prints), np.int64)
    a, b = simhash.close_pairs(groups, prints, bits)
    wanted = {(x, y) for y in range(len(prints)) for x in range(y) if int(prints[x] ^ prints[y]).bit_count() <= bits}
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == wanted and len(a) == len(wanted)


def test_license_scan_finds_whole_and_slightly_changed_notices(spark, none):
    notice = dict(licenses.NOTICES)["BSD-3-Clause"]
    rows = [(1, f"{_prose('en', 300, 1)} {notice.upper()}"), (2, notice.replace("conditions are", "terms are")),
            (3, _prose("en", 500, 2)), (4, "Released under the MIT\n  License."), (5, None), (6, ""), (7, "this license is free")]
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, known int")
    found = {(row["doc_id"], row["license"]): row["containment"] for row in licenses.scan_licenses(table).collect()}
    assert set(found) == {(1, "BSD-3-Clause"), (2, "BSD-3-Clause"), (4, "MIT")}
    assert found[1, "BSD-3-Clause"] == 1.0 and 0.8 <= found[2, "BSD-3-Clause"] < 1.0
    assert licenses.scan_licenses(none).count() == 0


def test_licenses_with_similar_notices_are_told_apart(spark):
    texts = [(license, f"{_prose('en', 40, n)} {notice}. {_prose('fr', 40, n)}") for n, (license, notice) in enumerate(licenses.NOTICES)]
    texts.append(("GPL-2.0-only", "Licensed under the GNU General Public License, version 2"))
    table = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = sorted((row["doc_id"], row["license"]) for row in licenses.scan_licenses(table).collect())
    assert found == [(n, license) for n, (license, _) in enumerate(texts)]


def test_mixing_repeats_small_sources_up_to_the_limit(spark, docs, none):
    table = spark.createDataFrame([(n, "a b c", "small" if n % 10 == 0 else "large") for n in range(2000)],
                                  "doc_id long, text string, source string")
    counts = {row["source"]: row["count"] for row in mixing.mix_sources(table, passes=2.0).groupBy("source").count().collect()}
    assert counts["large"] == 1800 and counts["small"] == pytest.approx(400, rel=0.05)
    mixed = mixing.mix_sources(docs)
    assert mixed.select("doc_id", "source", "text").distinct().count() == docs.select("doc_id", "source", "text").distinct().count()
    assert mixing.mix_sources(none).count() == 0


def test_exponent_meets_the_target_entropy(spark):
    shares = spark.createDataFrame([(0.9,), (0.08,), (0.02,)], "share double")
    found = mixing.find_exponent(shares, entropy=0.8)
    weights = np.array([0.9, 0.08, 0.02]) ** found
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(3), abs=1e-4)


def test_permutation_is_one_to_one_and_can_be_undone():
    for total in (1, 2, 5, 64, 1000):
        numbers = np.arange(total)
        placed = sharding.permute(numbers, total, seed=3)
        assert sorted(placed) == list(range(total))
        assert (sharding.permute(placed, total, seed=3, back=True) == numbers).all()


def test_shards_are_even_gapless_and_independent_of_layout(docs, none):
    placed = sharding.shard_documents(docs, shards=7).collect()
    slots: dict[int, list[int]] = {}
    for row in placed:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard_documents(docs.repartition(5), shards=7).collect()
    assert sorted(map(str, placed)) == sorted(map(str, again))
    assert sharding.shard_documents(none).count() == 0


def test_languages_of_held_out_documents(docs, none):
    found = language.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id < 120 and held_out")
    rows = found.collect()
    assert len(rows) > 10 and all(row["lang_pred"] == row["lang"] and row["score"] > 0.9 for row in rows)
    odd = {row["doc_id"]: row["lang_pred"] for row in language.identify(docs).where("doc_id in (200, 201, 202, 204)").collect()}
    assert set(odd.values()) == {"und"}
    assert language.identify(none).count() == 0


def test_code_lengths_are_those_of_a_distribution():
    draw = np.random.default_rng(0)
    grams = np.unique(np.concatenate([draw.integers(0, 1 << 32, 3000), (0x616263 << 8) + np.arange(256)])).astype(np.uint32)
    levels = language.learn(grams, draw.integers(1, 9, len(grams)))
    contexts = np.concatenate([grams[::50] >> 8, draw.integers(0, 1 << 24, 50), [0x616263]]).astype(np.uint32)
    bits = language.code_lengths(levels, ((contexts << 8)[:, None] + np.arange(256, dtype=np.uint32)).reshape(-1))
    assert np.exp2(-bits).reshape(-1, 256).sum(1) == pytest.approx(np.ones(len(contexts)))


def test_languages_of_a_rare_script_are_told_apart(spark):
    signs = {"xa": "山川田木林森", "xb": "言語話読書記"}  # two made-up languages among much Latin text
    draw = random.Random(3)
    rows = [(n, "en", string.printable * 20) for n in range(40)]
    rows += [(100 + n, lang, "".join(draw.choices(signs[lang], k=20))) for n in range(40) for lang in [("xa", "xb")[n % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language.identify(docs).join(docs, "doc_id").where("held_out and lang <> 'en'").collect()
    assert len(found) > 5 and all(row["lang_pred"] == row["lang"] for row in found)


def test_only_texts_in_learned_languages_are_kept(docs, none):
    draw = random.Random(4)
    noise = [(900 + n, "".join(draw.choices(string.ascii_lowercase + "   ", k=200)), ["en", None][n % 2]) for n in range(4)]
    other = [(910, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.", None),
             (911, "Все люди рождаются свободными и равными в своем достоинстве и правах.", None),
             (912, _prose("fr", 50, 912), None)]
    more = docs.sparkSession.createDataFrame(noise + other, "doc_id long, text string, lang string")
    kept = language.keep_identified(docs.unionByName(more, allowMissingColumns=True))
    ids = [row["doc_id"] for row in kept.collect()]
    assert kept.columns == docs.columns
    assert {*range(120), 205, 912} <= set(ids) and ids.count(203) == 2
    assert not {200, 201, 202, 204, 910, 911, *range(900, 904)} & set(ids)
    assert language.keep_identified(none).count() == 0


def test_lengths_with_few_texts_borrow_their_limit():
    limits = {(lang, length): most for lang, length, most in
              language.most_bits([("en", 4, 500, 2.0, 2.5), ("en", 2, 3, 9.0, 9.0), ("fr", 5, 1, 2.0, 2.0)])}
    assert limits["en", 4] == limits["en", 6] == pytest.approx(3.5)
    assert limits["en", 3] == pytest.approx(5.0) and limits["en", 2] == pytest.approx(8.0)
    assert limits["fr", 5] == pytest.approx(2.8)


def test_fingerprints_add_up_whatever_the_order():
    first, second = "one two three four\nfive six", "seven eight nine"
    whole = fingerprints.fingerprint(f"{first}\n{second}")
    assert (whole == fingerprints.fingerprint(f"{second}\n{first}")).all()
    assert (whole == fingerprints.insert(fingerprints.fingerprint(first), fingerprints.fingerprint(second))).all()
    assert (fingerprints.delete(whole, fingerprints.fingerprint(second)) == fingerprints.fingerprint(first)).all()
    assert (whole != fingerprints.fingerprint(first)).any()


def test_edits_take_the_next_documents_beginning(docs, none):
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = sorted(((row["doc_id"], row["text"] or "") for row in known.collect()), reverse=True)
    wanted = {}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        wanted[doc_id] = (len(text), sha256(edited.encode()).hexdigest(),
                          fingerprints.encode(fingerprints.fingerprint(text)),
                          fingerprints.encode(fingerprints.fingerprint(edited)))
    found = fingerprints.compare_edits(known).collect()
    assert {row["doc_id"]: tuple(row[1:5]) for row in found} == wanted and len(found) == len(wanted)
    assert all(0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1 for row in found)
    assert fingerprints.compare_edits(docs).count() == docs.count()
    assert fingerprints.compare_edits(none).count() == 0
