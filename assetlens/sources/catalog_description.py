"""Description lines of a live catalog namespace.

The metadata jobs read tables as the catalog prints them, one ``key:value``
line per property. This source produces those lines from Spark's own
catalog with ``DESCRIBE TABLE EXTENDED … AS JSON`` (Spark 4), so the same
jobs run on a live namespace as on an exported capture. Only table
metadata passes through the driver (about a dozen short lines per table);
file counts and sizes follow from a listing of the tables' folders.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from assetlens.sources.datasets import list_tables

LINES_SCHEMA = "table_seq bigint, line_no int, project_name string, line string, captured_at timestamp"


def _struct_text(name: str, fields) -> str:
    body = ", ".join(f"{f.dataType.simpleString()} {f.name}" for f in fields)
    return f"struct {name} {{ {body}}}" if fields else ""


def _millis(text: str | None) -> str:
    """Epoch milliseconds of an ISO time the catalog reports; 0 when unknown."""
    if not text or text.upper() == "UNKNOWN":
        return "0"
    when = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return str(int(when.timestamp() * 1000))


def describe_lines(spark: SparkSession, database: str, table: str) -> list[str]:
    """The description lines of one catalog table."""
    qualified = f"`{database}`.`{table}`"
    doc = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {qualified} AS JSON").first()[0])
    schema = spark.table(qualified).schema
    partition_names = set(doc.get("partition_columns") or [])
    data_fields = [f for f in schema.fields if f.name not in partition_names]
    partition_fields = [f for f in schema.fields if f.name in partition_names]
    storage = doc.get("storage_properties") or {}
    return [
        f"tableName:{table}",
        f"owner:{doc.get('owner') or ''}",
        f"location:{doc.get('location') or ''}",
        f"inputformat:{doc.get('input_format') or storage.get('inputFormat') or doc.get('provider') or ''}",
        f"outputformat:{doc.get('output_format') or storage.get('outputFormat') or doc.get('provider') or ''}",
        f"columns:{_struct_text('columns', data_fields)}",
        f"partitioned:{'true' if partition_fields else 'false'}",
        f"partitionColumns:{_struct_text('partition_columns', partition_fields)}",
        f"lastAccessTime:{_millis(doc.get('last_access'))}",
    ]


def describe_namespace(spark: SparkSession, database: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Description lines of ``tables``, by default all of ``database``, in the capture's shape."""
    captured = dt.datetime.now(dt.timezone.utc)
    rows = []
    for seq, table in enumerate(list_tables(spark, database) if tables is None else tables):
        for line_no, line in enumerate(describe_lines(spark, database, table), start=1):
            rows.append((seq, line_no, database, line, captured))
    return spark.createDataFrame(rows, LINES_SCHEMA)
