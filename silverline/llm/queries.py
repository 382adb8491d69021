"""The corpus operators applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import (embeddings, exact, fingerprints, language, licenses, mixing, packing, quality,
                            resampling, sharding, simhash, warc)
from silverline.session import new_run_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language and length."""
    trusted = quality.trusted_labels(_table(spark, tables_dir, "labels"))
    return quality.classify(_table(spark, tables_dir, "documents"), trusted).where("kept").drop("row_key", "kept")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in sequences of 4096 tokens."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path())
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to a WARC archive, as read back from it."""
    folder = new_run_root(spark, "archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        warc.page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id("refers_to_record").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the class of near-duplicates it is in."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, bits=2)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses whose notices documents contain."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mixture that repeats small sources up to twice, one row a copy."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), passes=2.0) \
        .select("doc_id", "source", "pass_number")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shuffled shards whose row counts differ by at most one."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of them is held out from training."""
    return language.identify(_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of embeddings with a cosine of 0.95 or more."""
    return embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"), threshold=0.95)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive fingerprints of every document and of an edited copy, and their likeness."""
    return fingerprints.compare_edits(_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts; a twentieth is drawn by it."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and the one that stays of those with its text."""
    known = exact.ExactDuplicates(spark, f"{tables_dir}/documents.parquet", new_run_root(spark, "exact-duplicates"))
    known.update()
    return known.documents().withColumnRenamed("digest", "text_sha256")
