"""From crawled documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before kept and the folder of input tables; all but the last return documents with the
columns they came with. ``run`` writes every step's result to the shared scratch folder
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.llm import language, mixing, packing, quality, simhash
from silverline.llm.common import materialise
from silverline.llm.queries import tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that don't read like trusted text."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.keep_good(docs, quality.trusted_labels(labels))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.keep_identified(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-duplicates."""
    return simhash.keep_first(docs, shingle=3, bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Even out the sources by repeating documents of small ones, up to twice."""
    own = docs.withColumnRenamed("pass_number", "__pass_number")  # a column that the mixture would replace
    return mixing.mix_sources(own, passes=2.0).drop("pass_number").withColumnRenamed("__pass_number", "pass_number")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("keep good documents", keep_good_documents),
    ("keep known languages", keep_known_languages),
    ("keep one of near-duplicates", keep_one_of_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name)
    return docs
