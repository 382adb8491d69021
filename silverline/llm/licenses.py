"""Find license notices in documents by MinHash over text windows.

Windows as long as a notice slide over the text, overlapping by three quarters, so that one
of them holds any whole occurrence. A window and a notice whose MinHash values agree in some
band are compared exactly: the notice is found if the window contains enough of its
five-word shingles. There are as many bands as it takes to meet every such window with the
wanted probability. Licenses with much wording in common are told apart by the shingles that
only one of them has. All of it runs as DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import materialise

SHINGLE = 5
CONTAINED = 0.8
RECALL = 0.9999

_GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
_GNU_TERMS = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
              "the Free Software Foundation, {}version {} of the License")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: {} Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. {} Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. ")
_BSD_NAMES = ("{} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission. ")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"

# Notices by SPDX identifier, as they are commonly worded.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of "
                   "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    *[("BSD-2-Clause", _BSD.format(*marks) + _BSD_END) for marks in ("**", "12")],
    *[("BSD-3-Clause", (_BSD + _BSD_NAMES).format(*marks) + _BSD_END) for marks in ("***", "123")],
    *[(f"{name}-{scope}", _GNU_TERMS.format(kind, either, version))
      for name, kind, version in _GNU for scope, either in (("only", ""), ("or-later", "either "))],
    *[(f"{name}-{scope}", f"licensed under the GNU {kind} Public License, version {version}{later}")
      for name, kind, version in _GNU for scope, later in (("only", ""), ("or-later", " or later"))],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "dedicated to the public domain under the Creative Commons CC0 1.0 Universal"),
]


def _shingles(text: Column) -> Column:
    """Hashes of a text's five-word runs, in order; words are letters and digits, lower-cased."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def runs(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - SHINGLE + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.xxhash64(F.array_join(F.slice(found, at, SHINGLE), " ")))

    # Through an array of one, so that the text is split once and not for every run.
    return F.transform(F.array(words), runs)[0]


def _signature(shingles: Column, bands: int) -> Column:
    def smallest(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda shingle: F.xxhash64(shingle, F.lit(band))))

    return F.array(*map(smallest, range(bands)))


def telling_words(notices: list[str]) -> list[str]:
    """Words of which every passage that contains enough of a notice has at least one.

    For each notice, its most widely shared words are taken until they touch more shingles
    than a passage may lack.
    """
    split = [re.findall(r"[^\W_]+", text.lower()) for text in notices]
    runs = [[words[at:at + SHINGLE] for at in range(max(1, len(words) - SHINGLE + 1))] for words in split]
    shared = Counter(word for words in split for word in set(words) if len(word) > 6)
    chosen: list[str] = []
    for words, parts in zip(split, runs, strict=True):
        ranked = sorted(set(words), key=lambda word: (word not in chosen, -shared[word], -len(word), word))
        mine: set[str] = set()
        for word in ranked:
            if sum(not mine.isdisjoint(part) for part in parts) > (1 - CONTAINED) * len(parts):
                break
            mine.add(word)
        chosen += sorted(mine.difference(chosen))
    return chosen


def tell_apart(notices: list[tuple[str, list[int]]]) -> list[tuple[list[list[int]], list[int]]]:
    """What tells each notice (license and shingles) from similar ones of other licenses.

    First, sets of shingles of each of which a passage must have one: those that a similar
    notice lacks. Second, shingles that it must not have or run into: those with which a
    longer notice goes on that contains the whole of this one.
    """
    found = []
    for license, shingles in notices:
        mine = set(shingles)
        others = [set(other) for name, other in notices if name != license and 2 * len(mine.intersection(other)) >= len(mine)]
        found.append(([sorted(mine - other) for other in others if mine - other],
                      sorted(set().union(*[other - mine for other in others if mine <= other]))))
    return found


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every license of which a document contains a notice.

    Returns ``doc_id``, ``license``, ``containment`` (the share of the notice's shingles, 0.8
    to 1) and ``word``, where the best window starts (from 0). Documents without a notice,
    null and empty texts give no row; repeated ids share theirs. Wording that several licenses
    share is no notice of any of them. Extra columns are ignored.
    """
    spark = docs.sparkSession
    notices = notices or NOTICES
    worded = [(row["license"], row["wanted"]) for row in spark.createDataFrame(notices, "license string, notice string")
              .select("license", F.array_distinct(_shingles(F.col("notice"))).alias("wanted")).collect()]
    templates = spark.createDataFrame(
        [(*notice, len(notice[1]), *marks) for notice, marks in zip(worded, tell_apart(worded), strict=True)],
        "license string, wanted array<long>, length int, telling array<array<long>>, beyond array<long>")
    known = sorted({shingle for _, wanted in worded for shingle in wanted})
    lengths = sorted({len(wanted) for _, wanted in worded})
    bands = max(map(_bands, lengths))

    # Any text with a notice has one of a few words, which is quickly seen.
    words = telling_words([text for _, text in notices])
    likely = F.exists(F.array(F.lower("text")), lambda text: _any([text.contains(word) for word in words]))
    texts = materialise(docs.where(likely).select("doc_id", _shingles(F.col("text")).alias("shingles")), "licenses") \
        .withColumn("known", F.array_intersect("shingles", F.array(*map(F.lit, known)).cast("array<long>"))) \
        .where(F.size("known") > 0)

    def starts(length: int) -> Column:
        every = F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(_stride(length)))
        return F.transform(every, lambda word: F.struct(
            word.alias("word"), F.lit(length).alias("length"), F.lit(length + _stride(length) - 1).alias("width")))

    windows = texts.select("doc_id", "shingles", "known", F.explode(F.flatten(F.array(*map(starts, lengths)))).alias("at")) \
        .select("doc_id", "known", "at.word", "at.length",
                F.slice("shingles", F.col("at.word") + 1, F.col("at.width")).alias("window"),
                F.slice("shingles", F.col("at.word") + F.col("at.width") + 1, SHINGLE).alias("after")) \
        .where(F.arrays_overlap("window", "known")).drop("known")
    signed = windows.select("*", F.posexplode(_signature(F.col("window"), bands)).alias("band", "value"))
    wanted = templates.select("*", F.posexplode(_signature(F.col("wanted"), bands)).alias("band", "value"))
    told = F.forall("telling", lambda some: F.arrays_overlap(F.col("window"), some)) \
        & ~F.arrays_overlap(F.concat("window", "after"), F.col("beyond"))
    found = signed.join(F.broadcast(wanted), ["length", "band", "value"]).where(told).select(
        "doc_id", "license", "word",
        (F.size(F.array_intersect("window", "wanted")) / F.col("length")).alias("containment"))
    best = F.max(F.struct("containment", (-F.col("word")).alias("back")))
    return found.where(F.col("containment") >= CONTAINED).groupBy("doc_id", "license").agg(best.alias("best")) \
        .select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("word"))


def _stride(length: int) -> int:
    return max(1, length // 4)


def _bands(length: int) -> int:
    """Bands with which a window that holds enough of a notice meets it almost surely."""
    needed = math.ceil(CONTAINED * length)
    alike = needed / (length + _stride(length) - 1 + length - needed)
    return 1 if alike >= 1 else math.ceil(math.log(1 - RECALL) / math.log(1 - alike))


def _any(conditions: list[Column]) -> Column:
    first, *rest = conditions
    for condition in rest:
        first = first | condition
    return first
