"""Profiles kept current day by day: what is read again, and what comes out."""

from __future__ import annotations

import uuid

import pytest
from assetlens.plans.day_profiles import day_profiles, refresh_day_counts

SCHEMA = "a int, b string, day string"


@pytest.fixture()
def database(spark, tmp_path):
    name = f"days_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    return name


def deliver(spark, table, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").partitionBy("day").saveAsTable(table)


def test_tables_are_kept_apart_and_the_order_of_deliveries_does_not_matter(spark, database, store):
    rows = [(i % 5, "v" * (i % 3), f"2026-01-0{1 + i % 4}") for i in range(40)]
    deliver(spark, f"{database}.once", rows)
    refresh_day_counts(spark, database, {"once": "day"}, store)
    for part in (rows[20:], rows[:7], rows[7:20]):
        deliver(spark, f"{database}.often", part)
        refresh_day_counts(spark, database, {"often": "day"}, store)
    result = day_profiles(spark, database, {"once": "day", "often": "day"}, store)
    once, often = ({tuple(r)[2:] for r in result.where(f"table_name = '{t}'").collect()} for t in ("once", "often"))
    assert once == often and len(once) == 4
