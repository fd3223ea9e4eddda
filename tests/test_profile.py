"""Profiling jobs against brute-force counts computed by DuckDB over the same files."""

from __future__ import annotations

import os

import duckdb
import pytest
from assetlens.sources.datasets import list_tables, scan_tables


def duck(data_dir):
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con


def test_lists_every_table(spark, sf001):
    names = list_tables(spark, sf001)
    assert len(names) == len([n for n in os.listdir(sf001) if n.endswith(".parquet")]) and "catalog_lines" in names and "conversations" in names


def test_scan_tables_pattern_and_exclude(spark, sf0001):
    assert sorted(scan_tables(spark, sf0001, pattern="person_*")) == ["person_bulk_load", "person_master", "person_staging"]
    assert "region" not in scan_tables(spark, sf0001, exclude=("region",))
