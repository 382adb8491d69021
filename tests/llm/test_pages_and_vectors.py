"""The web archive and the vector operator, against round trips and brute force. All rows are made up."""

from __future__ import annotations

import datetime as dt
from base64 import b32encode
from hashlib import sha1

import numpy as np
import pytest

from silverline.llm import embeddings, warc
from silverline.llm.components import connected_components

PAGES = [(1, "https://a.example/1", "<p>one</p>"), (2, "https://a.example/2", "<p>one</p>"),
         (3, None, None), (4, "https://a.example/4", ""), (5, "x y\r\nz", "é\r\n\r\n日本" * 1000),
         (None, "https://a.example/6", "<p>one</p>"),
         (None, None, "<p>one</p>"), (2, "https://a.example/2", "<p>one</p>"), (7, "", "last")]


def test_archive_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, digest string")
    folder = f"{scratch_dir}/archive"
    index = warc.write_archive(pages, folder)
    found = warc.read_archive(spark, folder).select("*", warc.page_id("record_id").alias("page_id"),
                                                       warc.page_id("refers_to_record").alias("refers_to")).collect()
    assert len(found) == len(PAGES)
    largest = {None: 4, "": 4, "<p>one</p>": 2}
    by_digest = {b32encode(sha1((html or "").encode()).digest()).decode(): html or "" for _, _, html in PAGES}
    for row in found:
        html = by_digest[row["payload_digest"]]
        response = row["page_id"] == largest.get(html, row["page_id"])
        assert row["payload_bytes"] == len(html.encode())
        assert row["record_type"] == ("response" if response else "revisit")
        assert row["refers_to"] == (None if response else largest[html])
        assert row["payload"] == (html.encode() if response else None)
    unnamed = [row["record_id"] for row in found if row["page_id"] is None]
    assert len(set(unnamed)) == 2
    place = index.where("page_id = 5").first().asDict()
    headers, payload = warc.read_record(folder, place)
    assert dt.datetime.strptime(headers["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
    assert headers["WARC-Type"] == "response" and payload.decode() == PAGES[4][2]


def test_archive_of_no_pages(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch_dir}/archive")
    assert warc.read_archive(spark, f"{scratch_dir}/archive").count() == 0


@pytest.mark.parametrize("leaf,block", [(400, 2000), (30, 16)])
def test_links_match_brute_force(spark, leaf, block):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((40, 16))
    close = np.concatenate([centre + 0.05 * draw.standard_normal((6, 16)) for centre in centres])
    vectors = np.concatenate([close, draw.standard_normal((60, 16)), close[:5], 3 * close[:5]]).astype(np.float32)
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    rows += [(1000 + n, vector, 1) for n, vector in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, leaf int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    classes = np.arange(len(vectors))
    for _ in range(len(vectors)):
        new = np.where(near, classes, len(vectors)).min(1)
        if (new == classes).all():
            break
        classes = new
    found = {row["vec_id"]: row for row in embeddings.near_duplicates(table, 0.95, leaf=leaf, block=block).collect()}
    assert len(found) == len(rows)
    assert [found[n]["component_id"] for n in range(len(vectors))] == classes.tolist()
    assert [found[n]["n_links"] for n in range(len(vectors))] == (near.sum(1) - 1).tolist()
    assert all(found[n]["n_links"] == 0 and found[n]["kept"] for n in range(1000, 1000 + len(odd)))


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicates(table).count() == 0


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(n, n + 1) for n in range(100, 140)]
    star = [(7, n) for n in range(200, 230)]
    edges = spark.createDataFrame([*chain, *star, (7, 200), (5, 5), (140, 99)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert found == {n: 99 for n in range(99, 141)} | {n: 7 for n in (7, *range(200, 230))}
