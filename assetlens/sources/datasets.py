"""Finding and opening the tables of a data set.

A data set is either a folder whose entries are Parquet tables
(``name.parquet`` files or folders, or plain table folders) or a catalog
namespace. Each table becomes one asset, named by its table name.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from assetlens.sources.snapshots import path_exists

# Names of the tables this library writes; a data set holding them does not
# profile its own results.
RESULT_TABLES = (
    "table_metadata",
    "table_profile",
    "table_quality",
    "table_value",
    "staging_quarantine",
    "staging_accepted",
    "catalog_line_quarantine",
)


# Tables opened at the same time. Opening one reads a file footer, so the driver mostly waits.
OPENERS = 16


def _is_path(source: str) -> bool:
    return "/" in source or ":" in source


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open one Parquet table of a data-set folder."""
    return spark.read.parquet(table_path(data_dir, name))


def list_tables(spark: SparkSession, source: str) -> list[str]:
    """Names of the tables of a folder or a catalog namespace, sorted.

    Folders are listed through the Hadoop file system of the session, so the
    same call works for local disks, HDFS and object stores. Entries whose
    name starts with ``_`` or ``.`` are bookkeeping files and are skipped.
    """
    if not _is_path(source):
        return sorted(
            t.name for t in spark.catalog.listTables(source) if not t.isTemporary
        )
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(root):
        entry = status.getPath().getName()
        if entry.startswith(("_", ".")):
            continue
        if entry.endswith(".parquet"):
            names.append(entry[: -len(".parquet")])
        elif status.isDirectory():
            names.append(entry)
    return sorted(names)


def open_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One table of a folder (``name.parquet`` or else ``name``) or of a catalog namespace."""
    if not _is_path(source):
        return spark.table(f"{source}.{name}")
    path = table_path(source, name)
    return spark.read.parquet(path if path_exists(spark, path) else f"{source.rstrip('/')}/{name}")


def scan_tables(
    spark: SparkSession,
    source: str,
    names: Iterable[str] | None = None,
    exclude: Iterable[str] = RESULT_TABLES,
    pattern: str = "*",
) -> dict[str, DataFrame]:
    """Open every table of a data set (or the listed ``names``) for a full scan, several at a time.

    ``pattern`` is a shell-style name filter (``"ods_*"``). ``exclude`` keeps
    the library's own result tables out of the set; pass an empty tuple to
    profile everything.
    """
    listed = list(names) if names is not None else list_tables(spark, source)
    skip = set(exclude)
    chosen = [n for n in listed if n not in skip and fnmatch.fnmatchcase(n, pattern)]
    with ThreadPoolExecutor(OPENERS) as pool:
        return dict(zip(chosen, pool.map(lambda name: open_table(spark, source, name), chosen)))


def tables_of(spark: SparkSession, data_dir: str, names: Iterable[str]) -> Mapping[str, DataFrame]:
    """Open the named tables of a data-set folder."""
    return {name: read_table(spark, data_dir, name) for name in names}
