"""The data files of live catalog tables, found wherever each table is stored.

A table may lie outside the warehouse folder, under any name. Its files are
therefore listed from the location that the catalog gives for it. Tables are
listed in groups whose rows are stored before the next group starts, so the
driver never holds the file list of more than one group.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.session import scratch_path
from assetlens.sources.snapshots import path_exists

#: Tables whose files are listed together.
GROUP = 64
_FILES = (
    "file_path string, project_name string, table_name string, partition_spec string, size_bytes long, modified_at timestamp"
)


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """The full path of a table's folder, None for a view."""
    doc = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}` AS JSON").first()[0])
    if not doc.get("location"):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(doc["location"])
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def namespace_files(spark: SparkSession, database: str, tables: Iterable[str]) -> DataFrame:
    """One row per data file under the location of each of ``tables``.

    Names that start with ``_`` or ``.`` are markers and unfinished writes and
    are left out. A table whose folder is empty or missing has no rows.
    """
    staged = scratch_path(spark, "table-files")
    found = {t: table_location(spark, database, t) for t in tables}
    stored = [(t, at) for t, at in sorted(found.items()) if at and path_exists(spark, at)]
    for start in range(0, len(stored), GROUP):
        group = stored[start : start + GROUP]
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(sorted({at for _, at in group}))
        # tables may share a folder, so each file is matched with every location above it
        above = [F.when(F.col("path").startswith(at + "/"), F.struct(F.lit(t).alias("table"), F.lit(at).alias("at"))) for t, at in group]
        owned = files.select("path", "length", "modificationTime", F.explode(F.array_compact(F.array(*above))).alias("owner"))
        below = F.expr("substring(path, length(owner.at) + 2)")
        owned.select(
            F.col("path").alias("file_path"),
            F.lit(database).alias("project_name"),
            F.col("owner.table").alias("table_name"),
            F.nullif(F.regexp_replace(below, r"/?[^/]*\z", ""), F.lit("")).alias("partition_spec"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        ).write.parquet(f"{staged}/group={start // GROUP}")
    if not stored:
        return spark.createDataFrame([], _FILES)
    return spark.read.schema(_FILES + ", group int").parquet(staged).drop("group")


def file_totals(files: DataFrame) -> DataFrame:
    """Per table the number, bytes, extreme sizes and newest time of its data files."""
    return files.groupBy("project_name", "table_name").agg(
        F.count(F.lit(1)).alias("total_num_files"),
        F.sum("size_bytes").alias("total_file_size"),
        F.max("size_bytes").alias("max_file_size"),
        F.min("size_bytes").alias("min_file_size"),
        F.max("modified_at").alias("modified_at"),
    )


def with_file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Catalog description ``lines`` with the file statistics that a full description ends with.

    Tables without files say so with zeros.
    """
    names = lines.where(F.col("line").startswith("tableName:")).select(
        "table_seq", "project_name", F.expr("substring(line, 11)").alias("table_name"), "captured_at"
    )
    known = names.join(file_totals(files), ["project_name", "table_name"], "left")
    values = {
        "totalNumberFiles": "total_num_files", "totalFileSize": "total_file_size", "maxFileSize": "max_file_size",
        "minFileSize": "min_file_size", "lastUpdateTime": "updated",
    }
    told = F.array(*[
        F.struct(F.lit(100 + i).alias("line_no"), F.concat(F.lit(f"{k}:"), F.coalesce(F.col(c), F.lit(0)).cast("string")).alias("line"))
        for i, (k, c) in enumerate(values.items())
    ])
    told = known.withColumn("updated", F.unix_millis("modified_at")).select("table_seq", "project_name", "captured_at", F.inline(told))
    return lines.unionByName(told)
