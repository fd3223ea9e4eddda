"""The snapshot store: per-day replacement, whole-table replacement and reattaching stored days."""

from __future__ import annotations

import os

import pytest

from assetlens.sources.snapshots import PROFILE, SnapshotStore, TableSpec, new_store

SCHEMA = "project_name string, table_name string, row_cnt long, distinct_cnt long, null_cnt long"
PEOPLE = TableSpec("people", (("k", "STRING", "key"), ("v", "BIGINT", "value")), partition_by=None)


def rows(spark, n, day=None):
    df = spark.createDataFrame([("p", "t", n, n, 0)], SCHEMA)
    return df if day is None else df.selectExpr("*", f"'{day}' AS statis_date")


def test_write_days_replaces_only_days_present(spark, store):
    store.write_days(PROFILE, rows(spark, 1, "2024-01-01").unionByName(rows(spark, 2, "2024-01-02")))
    store.write_days(PROFILE, rows(spark, 5, "2024-01-02"))
    got = sorted((r["statis_date"], r["row_cnt"]) for r in store.read(PROFILE).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 5)]
    assert store.partition_values(PROFILE) == ["2024-01-01", "2024-01-02"]


def test_stored_days_reattach_from_a_new_namespace(spark, store):
    store.write_day(PROFILE, rows(spark, 3), "2024-02-01")
    again = SnapshotStore(spark, store.database + "_again", store.location)
    assert [r["row_cnt"] for r in again.read_day(PROFILE, "2024-02-01").collect()] == [3]


def test_replace_swaps_after_the_new_copy_is_written(spark, store):
    store.overwrite(PEOPLE, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"))
    old_location = store.path(PEOPLE.name)
    current = store.read(PEOPLE)
    replaced = store.replace(PEOPLE, current.selectExpr("k", "v * 10 AS v"))
    assert sorted(tuple(r) for r in replaced.collect()) == [("a", 10), ("b", 20)]
    untouched = spark.read.parquet(old_location)
    assert sorted(tuple(r) for r in untouched.collect()) == [("a", 1), ("b", 2)]


def test_replace_refuses_dated_tables(spark, store):
    with pytest.raises(ValueError):
        store.replace(PROFILE, rows(spark, 1, "2024-01-01"))


def test_new_stores_do_not_share_folders(spark):
    root = spark.conf.get("spark.sql.warehouse.dir")
    a, b = new_store(spark, root), new_store(spark, root)
    assert a.database != b.database and a.location != b.location
    assert os.path.basename(a.location) == a.database


def test_failed_writes_keep_the_old_rows(spark, store):
    store.write_day(PROFILE, rows(spark, 3), "2024-03-01")
    store.overwrite(PEOPLE, spark.createDataFrame([("a", 1)], "k string, v long"))
    failing = rows(spark, 4).selectExpr("project_name", "table_name", "bigint(raise_error('stopped')) AS row_cnt", "distinct_cnt", "null_cnt")
    with pytest.raises(Exception, match="stopped"):
        store.write_day(PROFILE, failing, "2024-03-01")
    with pytest.raises(Exception, match="stopped"):
        store.overwrite(PEOPLE, failing.selectExpr("table_name AS k", "row_cnt AS v"))
    assert [r["row_cnt"] for r in store.read_day(PROFILE, "2024-03-01").collect()] == [3]
    assert [tuple(r) for r in store.read(PEOPLE).collect()] == [("a", 1)]
    store.write_day(PROFILE, rows(spark, 4).filter("false"), "2024-03-01")
    assert store.read_day(PROFILE, "2024-03-01").count() == 0


def test_a_day_whose_write_stopped_midway_is_finished_by_the_next_store(spark, store, monkeypatch):
    rows = lambda n: spark.createDataFrame([("p", f"t{i}", 1, 1, 0) for i in range(n)], "project_name string, table_name string, row_cnt long, distinct_cnt long, null_cnt long")
    store.write_day(PROFILE, rows(2), "2026-01-01")
    put = SnapshotStore._put_partition

    def stopped(self, spec, value, new):
        put(self, spec, value, new.limit(0))
        raise KeyboardInterrupt

    monkeypatch.setattr(SnapshotStore, "_put_partition", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.write_day(PROFILE, rows(3), "2026-01-01")
    monkeypatch.undo()
    assert store.read_day(PROFILE, "2026-01-01").count() == 0

    again = SnapshotStore(spark, store.database, store.location)
    assert again.read_day(PROFILE, "2026-01-01").count() == 3
    again.write_day(PROFILE, rows(1), "2026-01-01")
    assert SnapshotStore(spark, store.database, store.location).read_day(PROFILE, "2026-01-01").count() == 1
