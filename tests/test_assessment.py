"""Daily assessment runs: reruns, stops midway, and the laws of the value model."""

from __future__ import annotations

from collections import defaultdict

import pytest

from assetlens.operators import quality as Q
from assetlens.plans import assessment
from assetlens.plans.inputs import metadata_history, profile_history
from assetlens.sources.snapshots import METADATA, QUALITY, VALUE
from compare import rows_key


def keyed(df):
    return rows_key([tuple(r) for r in df.collect()])


def test_rerun_after_stop_keeps_one_clean_day_each(spark, sf001, store):
    stored = assessment.rerun_after_stop_job(spark, sf001, "2026-12-30", store=store)
    profile, metadata = profile_history(spark, sf001), metadata_history(spark, sf001)
    want = Q.quality_scores(profile, metadata, "2026-12-29").unionByName(
        Q.quality_scores(profile, metadata, "2026-12-30")
    )
    assert keyed(stored) == keyed(want)
    assert store.partition_values(VALUE) == ["2026-12-29", "2026-12-30"]


def test_daily_assessment_rerun_gives_same_rows(spark, sf001, store):
    first = keyed(assessment.daily_assessment_job(spark, sf001, store=store))
    second = keyed(assessment.daily_assessment_job(spark, sf001, store=store))
    assert first == second
    for spec in (METADATA, QUALITY, VALUE):
        assert store.partition_values(spec) == ["2026-12-31"]


def test_weights_are_non_negative_and_sum_to_one(spark, sf001):
    sums = defaultdict(float)
    for r in assessment.entropy_weights_job(spark, sf001).collect():
        assert r["weight"] >= -1e-12
        sums[r["project_name"]] += r["weight"]
    assert all(s == pytest.approx(1.0) for s in sums.values())


def test_entropies_between_zero_and_one(spark, sf001):
    for r in assessment.criterion_entropy_job(spark, sf001).collect():
        assert -1e-9 <= r["entropy"] <= 1 + 1e-9


def test_backfill_day_equals_daily_job(spark, sf001):
    profile, metadata = profile_history(spark, sf001), metadata_history(spark, sf001)
    day = Q.quality_backfill(profile, metadata).where("statis_date = '2026-12-20'")
    assert keyed(day) == keyed(Q.quality_scores(profile, metadata, "2026-12-20"))


def test_stability_between_zero_and_one(spark, odd):
    for r in assessment.stability_job(spark, odd).collect():
        assert 0.0 <= r["stab_score"] <= 1.0


def test_snapshot_setup_creates_commented_partitioned_tables(spark, store):
    assessment.create_snapshot_tables(store)
    described = spark.sql(f"DESCRIBE TABLE {store.qualified('table_quality')}").collect()
    comments = {r["col_name"]: r["comment"] for r in described}
    assert comments["null_score"] == "share of missing cells"
    assert any(r["col_name"] == "# Partition Information" for r in described)


def test_assess_assets_accumulates_history(spark, store):
    from datetime import datetime, timezone

    from assetlens.sources.snapshots import PROFILE

    # Made-up warehouse: two tables of project "p", described and listed.
    tables = {
        "orders_d": spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string"),
        "dim_geo": spark.createDataFrame([("x",), ("x",)], "code string"),
    }
    lines = spark.createDataFrame(
        [
            (0, 1, "p", "tableName:orders_d"),
            (0, 2, "p", "columns:struct columns { bigint id, string name}"),
            (0, 3, "p", "partitionColumns:"),
            (1, 1, "p", "tableName:dim_geo"),
            (1, 2, "p", "columns:struct columns { string code}"),
            (1, 3, "p", "partitionColumns:"),
        ],
        "table_seq bigint, line_no int, project_name string, line string",
    )
    when = datetime(2024, 1, 2, 6, tzinfo=timezone.utc)
    files = spark.createDataFrame(
        [
            ("/w/p.db/orders_d/part-0.parquet", "p", "orders_d", None, 10, when),
            ("/w/p.db/dim_geo/part-0.parquet", "p", "dim_geo", None, 20, when),
            ("/w/p.db/dim_geo/_SUCCESS", "p", "dim_geo", None, 0, when),
        ],
        "file_path string, project_name string, table_name string, partition_spec string, size_bytes bigint, modified_at timestamp",
    )
    first = assessment.assess_assets(store, tables, lines, files, "2024-01-01", project="p")
    second = assessment.assess_assets(store, tables, lines, files, "2024-01-02", project="p")
    assert first.count() == 2 and second.count() == 2
    assert store.partition_values(PROFILE) == ["2024-01-01", "2024-01-02"]
    quality = {r["table_name"]: r for r in store.read_day(QUALITY, "2024-01-02").collect()}
    assert quality["orders_d"]["null_score"] == pytest.approx(0.25)
    assert quality["dim_geo"]["uniq_score"] == pytest.approx(0.5)
    assert quality["orders_d"]["time_score"] == pytest.approx(1.0)


def test_assess_a_live_namespace(spark, store, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS live_ns")
    spark.sql("CREATE TABLE IF NOT EXISTS live_ns.orders_d (id BIGINT, name STRING) USING parquet")
    # stored elsewhere, below a folder that is named like another table
    elsewhere = tmp_path / "orders_d" / "live_ns.db"
    spark.sql(f"CREATE TABLE IF NOT EXISTS live_ns.dim_geo (code STRING) USING parquet LOCATION '{elsewhere}'")
    spark.sql("CREATE TABLE IF NOT EXISTS live_ns.nothing (code STRING) USING parquet")
    spark.sql("INSERT OVERWRITE TABLE live_ns.orders_d VALUES (1, 'a'), (2, NULL), (2, NULL)")
    spark.sql("INSERT OVERWRITE TABLE live_ns.dim_geo VALUES ('x'), ('y')")
    values = assessment.assess_namespace(spark, "live_ns", store, "2024-01-01")
    assert sorted(r["table_name"] for r in values.collect()) == ["dim_geo", "nothing", "orders_d"]
    found = {r["table_name"]: r for r in assessment.assessed_day(store, "2024-01-01").collect()}
    stored = [f.stat().st_size for f in elsewhere.glob("*.parquet")]
    assert (found["dim_geo"]["total_num_files"], found["dim_geo"]["total_file_size"]) == (len(stored), sum(stored))
    assert found["orders_d"]["total_num_files"] > 0 and found["nothing"]["total_num_files"] == 0
    quality = {r["table_name"]: r for r in store.read_day(QUALITY, "2024-01-01").collect()}
    assert quality["orders_d"]["null_score"] == pytest.approx(2 / 6)
    assert quality["orders_d"]["uniq_score"] == pytest.approx(2 / 3)
