"""Storage reports over a file listing (one row per file).

A file is a data file unless a path segment below its table folder starts
with ``_`` or ``.`` (job markers and unfinished writes). Every report is a
grouped aggregate, and Spark combines partial sums inside each task before
the shuffle, so a table holding a large share of all files does not
concentrate the work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions.text import is_hidden_path

# A table counts as fragmented when it has at least this many data files and
# its average data file is smaller than this many bytes (16 MiB).
SMALL_FILE_MIN_FILES = 100
SMALL_FILE_MAX_AVG_BYTES = 16 * 1024 * 1024

# Quantiles reported for data-file sizes, and the sketch accuracy (rank error
# at most 1/accuracy of the count).
FILE_SIZE_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``is_data``: whether the file holds table data."""
    return files.withColumn("is_data", ~is_hidden_path("file_path", "table_name"))


def table_storage_stats(files: DataFrame) -> DataFrame:
    """Per table folder with any listed file: data files, their bytes and newest time.

    ``last_update_time`` is whole epoch seconds of the newest data file,
    NULL for a folder holding only hidden files.
    """
    data = F.col("is_data")
    return (
        classify_files(files)
        .groupBy("project_name", "table_name")
        .agg(
            F.count(F.when(data, F.lit(1))).cast("long").alias("total_num_files"),
            F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0))
            .cast("long")
            .alias("total_file_size"),
            F.unix_seconds(F.max(F.when(data, F.col("modified_at")))).alias("last_update_time"),
        )
    )


def storage_by_project(files: DataFrame) -> DataFrame:
    """Per project: tables with data, data files and bytes, hidden files and bytes, empty files.

    Files are first summed per table folder, then per project, which avoids
    a distinct count over file rows.
    """
    data = F.col("is_data")
    per_table = (
        classify_files(files)
        .groupBy("project_name", "table_name")
        .agg(
            F.count(F.when(data, F.lit(1))).alias("data_files"),
            F.sum(F.when(data, F.col("size_bytes"))).alias("data_bytes"),
            F.count(F.when(~data, F.lit(1))).alias("hidden_files"),
            F.sum(F.when(~data, F.col("size_bytes"))).alias("hidden_bytes"),
            F.count(F.when(data & (F.col("size_bytes") == 0), F.lit(1))).alias("empty_files"),
        )
    )
    return per_table.groupBy("project_name").agg(
        F.count(F.when(F.col("data_files") > 0, F.lit(1))).cast("long").alias("tables"),
        F.sum("data_files").cast("long").alias("data_files"),
        F.coalesce(F.sum("data_bytes"), F.lit(0)).cast("long").alias("data_bytes"),
        F.sum("hidden_files").cast("long").alias("hidden_files"),
        F.coalesce(F.sum("hidden_bytes"), F.lit(0)).cast("long").alias("hidden_bytes"),
        F.sum("empty_files").cast("long").alias("empty_files"),
    )


def data_files(files: DataFrame) -> DataFrame:
    """Only the data files of a listing."""
    return classify_files(files).where(F.col("is_data")).drop("is_data")


def partition_storage_stats(files: DataFrame) -> DataFrame:
    """Files, bytes and newest modification per table partition (NULL spec: unpartitioned)."""
    return (
        data_files(files)
        .groupBy("project_name", "table_name", "partition_spec")
        .agg(
            F.count(F.lit(1)).cast("long").alias("files"),
            F.sum("size_bytes").cast("long").alias("bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def small_file_tables(
    files: DataFrame,
    min_files: int = SMALL_FILE_MIN_FILES,
    max_avg_bytes: int = SMALL_FILE_MAX_AVG_BYTES,
) -> DataFrame:
    """Tables with at least ``min_files`` data files averaging under ``max_avg_bytes``.

    The average is compared exactly, as ``bytes < max_avg_bytes * files``.
    """
    per_table = (
        data_files(files)
        .groupBy("project_name", "table_name")
        .agg(
            F.count(F.lit(1)).cast("long").alias("files"),
            F.sum("size_bytes").cast("long").alias("bytes"),
        )
    )
    return per_table.where(
        (F.col("files") >= F.lit(min_files))
        & (F.col("bytes").cast("decimal(38,0)") < F.col("files").cast("decimal(38,0)") * F.lit(max_avg_bytes))
    ).withColumn("avg_bytes", F.col("bytes").cast("double") / F.col("files").cast("double"))


def file_size_quantiles(files: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per project: data-file count and approximate 50th, 90th and 99th size percentiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so the
    sizes are never sorted or gathered in one place; each reported value is
    one of the project's actual sizes.
    """
    q = F.percentile_approx("size_bytes", list(FILE_SIZE_QUANTILES), accuracy)
    return (
        data_files(files)
        .groupBy("project_name")
        .agg(F.count(F.lit(1)).cast("long").alias("data_files"), q.alias("q"))
        .select(
            "project_name",
            "data_files",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


# Days before the capture day whose partitions a daily table should hold.
PARTITION_GAP_DAYS = 30


def partition_gaps(files: DataFrame, capture_day: str, days: int = PARTITION_GAP_DAYS) -> DataFrame:
    """Missing day partitions of daily tables in the ``days`` days before ``capture_day``.

    A table counts as daily when its name ends with ``_d`` and it has at
    least one data file under a ``statis_date=yyyy-MM-dd`` partition. Each
    such table is expected to hold every day from ``capture_day - days`` to
    the day before the capture day; one row per expected day without a data
    file. The expected days are generated per table (``days`` rows each), so
    the work grows with the number of tables, never with their files.
    """
    day_key = F.regexp_extract(F.col("partition_spec"), r"(?:^|/)statis_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1)
    present = (
        data_files(files)
        .where(F.col("table_name").endswith("_d"))
        .withColumn("day", day_key)
        .where(F.col("day") != "")
        .select("project_name", "table_name", "day")
        .distinct()
    )
    end = F.date_sub(F.to_date(F.lit(capture_day)), 1)
    expected = (
        present.select("project_name", "table_name")
        .distinct()
        .select(
            "project_name",
            "table_name",
            F.explode(F.sequence(F.date_sub(F.to_date(F.lit(capture_day)), days), end)).alias("_d"),
        )
        .select("project_name", "table_name", F.date_format("_d", "yyyy-MM-dd").alias("day"))
    )
    return expected.join(present, ["project_name", "table_name", "day"], "left_anti").withColumnRenamed(
        "day", "missing_day"
    )
