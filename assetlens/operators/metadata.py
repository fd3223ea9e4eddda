"""Table metadata from the catalog's description lines and the storage listing.

The catalog prints each table as ``key:value`` text lines. Lines are split at
their first colon and turned into one wide row per described table with a
conditional aggregate (one shuffle by table); the metadata snapshot then
joins the per-table storage totals, which are aggregated from the file
listing before the join so the join sees one row per table on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.functions.scores import declared_frequency
from assetlens.functions.text import (
    INTEGER_TEXT,
    integer_or_null,
    millis_to_seconds,
    top_level_field_count,
)
from assetlens.operators.storage import classify_files, table_storage_stats

# Keys of a table description, in the order the catalog prints them.
KNOWN_KEYS = (
    "tableName",
    "owner",
    "location",
    "inputformat",
    "outputformat",
    "columns",
    "partitioned",
    "partitionColumns",
    "totalNumberFiles",
    "totalFileSize",
    "maxFileSize",
    "minFileSize",
    "lastAccessTime",
    "lastUpdateTime",
)
# Keys whose values must be integers.
NUMERIC_KEYS = (
    "totalNumberFiles",
    "totalFileSize",
    "maxFileSize",
    "minFileSize",
    "lastAccessTime",
    "lastUpdateTime",
)
# Properties of the wide per-table view.
WIDE_KEYS = (
    "tableName",
    "owner",
    "partitioned",
    "columns",
    "totalNumberFiles",
    "totalFileSize",
    "lastAccessTime",
    "lastUpdateTime",
)

_BLANK = r"^\s*\z"


def split_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key`` and ``value``: the text before and after the first colon.

    Blank lines and lines without a colon get NULL for both.
    """
    text = F.col(line)
    usable = ~text.rlike(_BLANK) & (F.instr(text, ":") > 0)
    parts = F.split(text, ":", 2)
    return lines.withColumn("key", F.when(usable, parts.getItem(0))).withColumn(
        "value", F.when(usable, parts.getItem(1))
    )


def pivot_properties(
    lines: DataFrame,
    keys: Sequence[str] = KNOWN_KEYS,
    id_col: str = "table_seq",
    carry: Sequence[str] = ("project_name",),
    key_col: str = "key",
    value_col: str = "value",
) -> DataFrame:
    """One wide row per ``id_col`` with one column per key from long key/value rows.

    A repeated key gives its greatest value, an absent key NULL, and keys not
    listed are dropped. Every id appears, even one whose lines are all
    unusable. ``carry`` columns are constant per id. Description lines
    without ``key_col`` are first split at their first colon.
    """
    kv = split_lines(lines) if key_col not in lines.columns else lines
    return kv.groupBy(id_col).agg(
        *[F.max(c).alias(c) for c in carry],
        *[F.max(F.when(F.col(key_col) == F.lit(k), F.col(value_col))).alias(k) for k in keys],
    )


def catalog_properties_wide(lines: DataFrame) -> DataFrame:
    """The wide view of the main properties, columns named by lower-case key."""
    wide = pivot_properties(lines, WIDE_KEYS)
    return wide.select(
        "table_seq", "project_name", *[F.col(k).alias(k.lower()) for k in WIDE_KEYS]
    )


def column_count(columns: Column, partition_columns: Column) -> Column:
    """Data fields plus partition fields of a description, as an INT."""
    return (top_level_field_count(columns) + top_level_field_count(partition_columns)).cast("int")


def table_schema_info(lines: DataFrame) -> DataFrame:
    """Owner, partitioning, column count and last access of every described table."""
    wide = pivot_properties(lines, KNOWN_KEYS)
    return wide.select(
        "table_seq",
        "project_name",
        F.col("tableName").alias("table_name"),
        "owner",
        "partitioned",
        column_count(F.col("columns"), F.col("partitionColumns")).alias("cols_cnt"),
        millis_to_seconds("lastAccessTime").alias("last_access_time"),
    )


def table_metadata(lines: DataFrame, files: DataFrame, day: str) -> DataFrame:
    """The dated metadata snapshot of every catalogued table.

    Storage totals come from the listing (data files only); a table without
    files keeps its row with 0 files, 0 bytes and no update time. Files of
    tables the catalog does not describe are ignored.
    """
    info = table_schema_info(lines)
    stats = table_storage_stats(files)
    joined = info.join(stats, ["project_name", "table_name"], "left")
    return joined.select(
        "project_name",
        "table_name",
        "owner",
        "partitioned",
        "cols_cnt",
        F.coalesce("total_num_files", F.lit(0)).cast("long").alias("total_num_files"),
        F.coalesce("total_file_size", F.lit(0)).cast("long").alias("total_file_size"),
        "last_access_time",
        "last_update_time",
        declared_frequency("table_name").alias("freq"),
        F.lit(day).alias("statis_date"),
    )


def declared_frequencies(lines: DataFrame) -> DataFrame:
    """``project_name, table_name, freq`` for every distinct described table name."""
    kv = split_lines(lines)
    names = (
        kv.where(F.col("key") == "tableName")
        .select("project_name", F.col("value").alias("table_name"))
        .distinct()
    )
    return names.select("project_name", "table_name", declared_frequency("table_name").alias("freq"))


def catalogued_tables(lines: DataFrame) -> DataFrame:
    """Distinct ``(project_name, table_name)`` pairs named by tableName lines."""
    kv = split_lines(lines)
    return (
        kv.where(F.col("key") == "tableName")
        .select("project_name", F.col("value").alias("table_name"))
        .distinct()
    )


QUARANTINE_REASONS = ("blank", "no_key", "unknown_key", "repeated_key", "not_integer", "missing_key")


def line_problems(lines: DataFrame) -> DataFrame:
    """Every line with ``reason``: why the metadata job cannot use it, or NULL.

    Reasons, first that applies: ``blank``, ``no_key``, ``unknown_key``
    (case-sensitive), ``repeated_key`` (the key is already on a lower line
    of the same table), ``not_integer`` (a numeric key whose value is not an
    optional minus sign and digits). The first line of each key comes from a
    grouped minimum joined back, which Spark combines inside each task, so a
    key repeated very often in one description stays cheap.
    """
    text = F.col("line")
    kv = split_lines(lines)
    first = (
        kv.where(F.col("key").isNotNull())
        .groupBy("table_seq", "key")
        .agg(F.min("line_no").alias("_first_line"))
    )
    checked = kv.join(first, ["table_seq", "key"], "left")
    return checked.withColumn(
        "reason",
        F.when(text.rlike(_BLANK), F.lit("blank"))
        .when(F.instr(text, ":") == 0, F.lit("no_key"))
        .when(~F.col("key").isin(*KNOWN_KEYS), F.lit("unknown_key"))
        .when(F.col("line_no") > F.col("_first_line"), F.lit("repeated_key"))
        .when(
            F.col("key").isin(*NUMERIC_KEYS) & ~F.col("value").rlike(INTEGER_TEXT),
            F.lit("not_integer"),
        ),
    ).drop("_first_line")


def catalog_line_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason, plus one ``missing_key`` row per absent known key."""
    checked = line_problems(lines)
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "table_seq", "line_no", "project_name", "line", "reason"
    )
    present = split_lines(lines).groupBy("table_seq").agg(
        F.max("project_name").alias("project_name"),
        F.collect_set(F.when(F.col("key").isin(*KNOWN_KEYS), F.col("key"))).alias("keys"),
    )
    missing = present.select(
        "table_seq",
        "project_name",
        F.explode(F.array_except(F.array(*[F.lit(k) for k in KNOWN_KEYS]), F.col("keys"))).alias(
            "absent"
        ),
    ).select(
        "table_seq",
        F.lit(None).cast("int").alias("line_no"),
        "project_name",
        F.lit(None).cast("string").alias("line"),
        F.lit("missing_key").alias("reason"),
    )
    return rejected.unionByName(missing)


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The lines that pass every check, unchanged."""
    return line_problems(lines).where(F.col("reason").isNull()).select(*lines.columns)


def catalog_storage_drift(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Catalogued tables whose recorded file count or bytes disagree with storage.

    A catalog value that is absent or not an integer counts as a
    disagreement and is reported as NULL.
    """
    wide = pivot_properties(lines, ("tableName", "totalNumberFiles", "totalFileSize"))
    catalog = wide.select(
        "project_name",
        F.col("tableName").alias("table_name"),
        integer_or_null("totalNumberFiles").alias("catalog_files"),
        integer_or_null("totalFileSize").alias("catalog_bytes"),
    )
    listed = table_storage_stats(files).select(
        "project_name",
        "table_name",
        F.col("total_num_files").alias("listed_files"),
        F.col("total_file_size").alias("listed_bytes"),
    )
    joined = catalog.join(listed, ["project_name", "table_name"], "left").select(
        "project_name",
        "table_name",
        "catalog_files",
        "catalog_bytes",
        F.coalesce("listed_files", F.lit(0)).cast("long").alias("listed_files"),
        F.coalesce("listed_bytes", F.lit(0)).cast("long").alias("listed_bytes"),
    )
    agree = F.col("catalog_files").eqNullSafe(F.col("listed_files")) & F.col(
        "catalog_bytes"
    ).eqNullSafe(F.col("listed_bytes"))
    return joined.where(~agree)


def cold_tables(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Catalogued tables never read (lastAccessTime exactly '0'), with the storage they hold."""
    wide = pivot_properties(lines, ("tableName", "lastAccessTime", "lastUpdateTime"))
    cold = wide.where(F.col("lastAccessTime") == "0").select(
        "project_name",
        F.col("tableName").alias("table_name"),
        millis_to_seconds("lastUpdateTime").alias("last_update"),
    )
    held = files.groupBy("project_name", "table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")
    )
    return cold.join(held, ["project_name", "table_name"], "left").select(
        "project_name",
        "table_name",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        "last_update",
    )


def orphan_storage_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Table folders in storage that the catalog no longer describes.

    Files are first reduced to one row per folder, so the anti-join compares
    folder totals with the catalogued names, never file rows.
    """
    per_table = files.groupBy("project_name", "table_name").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.max("modified_at").alias("newest"),
    )
    return per_table.join(catalogued_tables(lines), ["project_name", "table_name"], "left_anti")


def empty_tables(lines: DataFrame, files: DataFrame, profile: DataFrame, day: str) -> DataFrame:
    """Catalogued tables with no data files, or a zero row count in the day's profile."""
    tables = catalogued_tables(lines)
    data = (
        classify_files(files)
        .where(F.col("is_data"))
        .groupBy("project_name", "table_name")
        .agg(F.count(F.lit(1)).alias("data_files"))
    )
    profiled = (
        profile.where(F.col("statis_date") == F.lit(day))
        .groupBy("project_name", "table_name")
        .agg(F.max(F.col("row_cnt") == 0).alias("zero_rows"))
    )
    out = (
        tables.join(data, ["project_name", "table_name"], "left")
        .join(profiled, ["project_name", "table_name"], "left")
        .select(
            "project_name",
            "table_name",
            F.col("data_files").isNull().alias("no_files"),
            "zero_rows",
        )
    )
    return out.where(F.col("no_files") | F.coalesce(F.col("zero_rows"), F.lit(False)))
