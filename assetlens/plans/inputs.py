"""Opening the warehouse-assessment tables of a data-set folder, and default run days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.dates import DAY_TEXT
from assetlens.session import checkpoint_root
from assetlens.sources.datasets import read_table
from assetlens.sources.snapshots import SnapshotStore, new_store

CATALOG_LINES = "catalog_lines"
TABLE_FILES = "table_files"
PROFILE_HISTORY = "profile_history"
METADATA_HISTORY = "metadata_history"
PERSON_MASTER = "person_master"
PERSON_STAGING = "person_staging"


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's description lines."""
    return read_table(spark, data_dir, CATALOG_LINES)


def table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storage listing, one row per file."""
    return read_table(spark, data_dir, TABLE_FILES)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily profile snapshots."""
    return read_table(spark, data_dir, PROFILE_HISTORY)


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily metadata snapshots."""
    return read_table(spark, data_dir, METADATA_HISTORY)


def person_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person master before a refresh."""
    return read_table(spark, data_dir, PERSON_MASTER)


def person_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incoming person extract."""
    return read_table(spark, data_dir, PERSON_STAGING)


def capture_day(spark: SparkSession, data_dir: str) -> str:
    """The UTC day on which the catalog description was captured (its latest line)."""
    newest = catalog_lines(spark, data_dir).agg(F.max("captured_at").alias("t"))
    row = newest.select(
        F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds("t") / 86400).cast("int")), "yyyy-MM-dd").alias("d")
    ).first()
    if row is None or row["d"] is None:
        raise ValueError("the catalog description holds no lines, so it has no capture day")
    return row["d"]


def latest_metadata_day(spark: SparkSession, data_dir: str) -> str:
    """The latest well-formed day of the stored metadata snapshots."""
    days = metadata_history(spark, data_dir).where(F.col("statis_date").rlike(DAY_TEXT))
    row = days.agg(F.max("statis_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("no metadata snapshot day found")
    return row["d"]


def default_store(spark: SparkSession) -> SnapshotStore:
    """A fresh snapshot store under the session's checkpoint folder."""
    return new_store(spark, checkpoint_root(spark))
