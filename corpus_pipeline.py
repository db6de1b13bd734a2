"""Turn a table of documents into packed training sequences.

Each stage takes the documents that the one before it kept. Bad texts go first,
then those that break the quality rules; one document of each group of similar
ones stays, secrets are masked, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotmap.llm import adaptive_rules, packing, passage_attention, secret_ownership, shingle_join
from ballotmap.llm.tables import read, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return passage_attention.keep_good(docs, read(spark, sf_dir, "labels"))


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return adaptive_rules.keep_good(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shingle_join.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_ownership.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.word_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_within_rules),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table; every stage's result is stored before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
