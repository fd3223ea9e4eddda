"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes the documents that the stage before kept and returns the same
columns, except the last, which returns the packed pieces. Stage results are
written as Parquet under the session's checkpoint folder and read again, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from assetlens.llm import decontamination, packing, pseudonyms, quality_rules, similarity
from assetlens.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similarity.keep_one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that copy no item of the ``benchmark`` table."""
    return decontamination.drop_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with pseudonyms for personal data.

    The key comes from the session setting ``spark.assetlens.pseudonym.key``;
    without it each run has a random one, and values stay linked within it.
    """
    return pseudonyms.pseudonymize_documents(docs, pseudonyms.session_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_distinct),
    ("benchmark leaks", drop_leaks),
    ("private data", hide_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
