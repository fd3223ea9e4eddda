"""Feature jobs over the shared tables of a data-set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetlens.functions.arrays import weighted_terms
from assetlens.functions.dates import snapshot_date_key
from assetlens.operators import features as FE
from assetlens.sources.datasets import read_table

# Account-balance split points: below 0, 0-2500, 2500-5000, 5000-7500, 7500 and above.
BALANCE_SPLITS = (0.0, 2500.0, 5000.0, 7500.0)
# Line-item measures scaled into one feature vector.
LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount")
# Weights applied to the two leading embedding elements.
EMBEDDING_WEIGHTS = (0.5, 0.25)


def balance_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer account balance as its bin index."""
    customers = read_table(spark, data_dir, "customer")
    return FE.bucketize(customers, "c_acctbal", BALANCE_SPLITS, out="c_acctbal_bin").select(
        "c_custkey", "c_acctbal_bin"
    )


def balance_smoothing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer account balance replaced by the mean of its bin."""
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_acctbal")
    return FE.smooth_by_bin_mean(customers, "c_acctbal", BALANCE_SPLITS)


def line_scaling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items with three measures scaled to [0, 1] as one array."""
    return FE.min_max_scale(read_table(spark, data_dir, "lineitem"), LINE_MEASURES)


def language_entropy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy in bits of document languages per source."""
    return FE.class_entropy(read_table(spark, data_dir, "documents"), "lang", by=("source",))


def embedding_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading embedding elements weighted element by element."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.select("vec_id", weighted_terms("embedding", EMBEDDING_WEIGHTS).alias("weighted"))


def event_day_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event timestamps as yyyy-MM-dd day keys."""
    events = read_table(spark, data_dir, "events")
    return events.select("event_id", "ts", snapshot_date_key("ts").alias("statis_date"))


def staging_column_entropy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, NULL cells and value entropy per staging column."""
    return FE.column_value_entropy(read_table(spark, data_dir, "person_staging"))

