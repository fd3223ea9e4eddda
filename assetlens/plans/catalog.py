"""Jobs over the catalog description and the storage listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.scores import timeliness_band, update_lag_days
from assetlens.operators import metadata as M
from assetlens.operators import storage as S
from assetlens.plans.inputs import capture_day, catalog_lines, default_store, profile_history, table_files
from assetlens.sources.snapshots import METADATA, SnapshotStore, TableSpec

QUARANTINE = TableSpec(
    "catalog_line_quarantine",
    (
        ("table_seq", "BIGINT", "number of the described table in the capture"),
        ("line_no", "INT", "position of the line; NULL for a missing key"),
        ("project_name", "STRING", "project of the table"),
        ("line", "STRING", "the rejected line; NULL for a missing key"),
        ("reason", "STRING", "blank, no_key, unknown_key, repeated_key, not_integer or missing_key"),
    ),
    partition_by=None,
)

ACCEPTED = TableSpec(
    "catalog_lines_accepted",
    (
        ("table_seq", "BIGINT", "number of the described table in the capture"),
        ("line_no", "INT", "position of the line within the description"),
        ("project_name", "STRING", "project of the table"),
        ("line", "STRING", "key:value text"),
        ("captured_at", "TIMESTAMP", "when the description was taken"),
    ),
    partition_by=None,
)


def metadata_snapshot_job(
    spark: SparkSession, data_dir: str, run_date: str | None = None, store: SnapshotStore | None = None
) -> DataFrame:
    """Build and store the metadata snapshot of the run day (default: capture day)."""
    day = run_date or capture_day(spark, data_dir)
    store = store or default_store(spark)
    snapshot = M.table_metadata(catalog_lines(spark, data_dir), table_files(spark, data_dir), day)
    store.write_day(METADATA, snapshot, day)
    return store.read_day(METADATA, day)


def schema_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner, partitioning, column count and last access of every described table."""
    return M.table_schema_info(catalog_lines(spark, data_dir))


def properties_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The description lines as one wide row of properties per table."""
    return M.catalog_properties_wide(catalog_lines(spark, data_dir))


def declared_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared refresh rhythm of every described table name."""
    return M.declared_frequencies(catalog_lines(spark, data_dir))


def line_quarantine_job(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Store rejected catalog lines in the quarantine table and the accepted ones beside it."""
    store = store or default_store(spark)
    lines = catalog_lines(spark, data_dir)
    store.overwrite(QUARANTINE, M.catalog_line_quarantine(lines))
    store.overwrite(ACCEPTED, M.accepted_lines(lines))
    return store.read(QUARANTINE)


def storage_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables whose catalog file statistics disagree with the storage listing."""
    return M.catalog_storage_drift(catalog_lines(spark, data_dir), table_files(spark, data_dir))


def orphan_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage folders of tables the catalog no longer describes."""
    return M.orphan_storage_files(catalog_lines(spark, data_dir), table_files(spark, data_dir))


def cold_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Never-read catalogued tables with the files and bytes they hold."""
    return M.cold_tables(catalog_lines(spark, data_dir), table_files(spark, data_dir))


def empty_tables_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Catalogued tables without data files or with a zero row count on the capture day."""
    day = run_date or capture_day(spark, data_dir)
    return M.empty_tables(
        catalog_lines(spark, data_dir), table_files(spark, data_dir), profile_history(spark, data_dir), day
    )


def table_storage_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files, bytes and newest update per table folder of the listing."""
    return S.table_storage_stats(table_files(spark, data_dir))


def storage_by_project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data and hidden files and bytes per project."""
    return S.storage_by_project(table_files(spark, data_dir))


def partition_storage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and newest modification per table partition."""
    return S.partition_storage_stats(table_files(spark, data_dir))


def small_file_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables split into many small data files."""
    return S.small_file_tables(table_files(spark, data_dir))


def file_size_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate data-file size percentiles per project."""
    return S.file_size_quantiles(table_files(spark, data_dir))


def owner_asset_summary(metadata: DataFrame) -> DataFrame:
    """Per owner (NULL and '' are groups of their own): tables, bytes and stale tables."""
    band = timeliness_band(update_lag_days("last_update_time", F.col("statis_date")))
    return metadata.groupBy("owner").agg(
        F.count(F.lit(1)).cast("long").alias("tables"),
        F.coalesce(F.sum("total_file_size"), F.lit(0)).cast("long").alias("total_file_size"),
        F.count(F.when(band > F.col("freq"), F.lit(1))).cast("long").alias("stale"),
    )


def owner_asset_summary_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Owner summary from the capture day's metadata snapshot."""
    day = run_date or capture_day(spark, data_dir)
    snapshot = M.table_metadata(catalog_lines(spark, data_dir), table_files(spark, data_dir), day)
    return owner_asset_summary(snapshot)


def partition_gaps_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Missing day partitions of daily tables in the 30 days before the capture day."""
    day = run_date or capture_day(spark, data_dir)
    return S.partition_gaps(table_files(spark, data_dir), day)
