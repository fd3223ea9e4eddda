"""Idempotent micro-batch sinks.

A ``foreachBatch`` function may run again for the same batch after a
restart. Every sink here writes each batch's result under the batch's own
id, replacing what a previous attempt wrote, so replaying a batch never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetlens.sources.snapshots import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_versions(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch versions stored under ``root`` (folders ``batch_id=<n>`` with a commit marker)."""
    if not path_exists(spark, root):
        return []
    hpath, fs = _fs(spark, root)
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            marker = status.getPath().toString() + "/_SUCCESS"
            if path_exists(spark, marker):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def version_path(root: str, batch_id: int) -> str:
    """Folder of the version stored for ``batch_id``."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Store ``df`` as the version of ``batch_id``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def latest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest stored version older than ``batch_id``."""
    older = [b for b in batch_versions(spark, root) if b < batch_id]
    return older[-1] if older else None


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest stored version, or an empty frame with ``schema``."""
    versions = batch_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def remove_version(spark: SparkSession, root: str, batch_id: int) -> None:
    """Delete one stored version folder (only for versions the caller itself wrote)."""
    hpath, fs = _fs(spark, version_path(root, batch_id))
    fs.delete(hpath, True)
