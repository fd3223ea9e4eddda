"""Laws the jobs must keep whatever the data: bounds, sums, id uniqueness, partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assetlens.operators import features as FE
from assetlens.operators import identity as I
from assetlens.operators import quality as Q
from assetlens.plans.inputs import metadata_history, person_master, person_staging, profile_history
from assetlens.sources.datasets import read_table
from compare import rows_key


def test_smoothing_keeps_the_column_sum(spark, odd):
    customers = read_table(spark, odd, "customer").select("c_custkey", "c_acctbal")
    before = customers.agg(F.sum("c_acctbal")).first()[0]
    smoothed = FE.smooth_by_bin_mean(customers, "c_acctbal", [0, 2500, 5000, 7500])
    after = smoothed.agg(F.sum("c_acctbal")).first()[0]
    assert after == pytest.approx(before, rel=1e-9)
    per_bin = FE.bucketize(smoothed, "c_acctbal", [0, 2500, 5000, 7500], out="bin").groupBy("bin").agg(
        F.count_distinct("c_acctbal").alias("values")
    )
    assert all(r["values"] <= 1 for r in per_bin.collect())


def test_new_ids_repeat_no_existing_id(spark, odd):
    staging, master = person_staging(spark, odd), person_master(spark, odd)
    new = I.assign_ids(I.new_entities(I.stage_entities(staging), staging, master), I.largest_id(master))
    new_ids = [r["oneid"] for r in new.collect()]
    assert len(new_ids) == len(set(new_ids))
    existing = {r["oneid"] for r in master.select("oneid").collect()}
    assert not existing & set(new_ids)
    numbers = sorted(int(x) for x in new_ids)
    assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))


def test_scores_do_not_depend_on_partitioning(spark, odd):
    profile, metadata = profile_history(spark, odd), metadata_history(spark, odd)
    a = Q.quality_backfill(profile.repartition(1), metadata.repartition(1))
    b = Q.quality_backfill(profile.repartition(7, "table_name"), metadata.repartition(5))
    assert rows_key([tuple(r) for r in a.collect()]) == rows_key([tuple(r) for r in b.collect()])


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from assetlens.plans import assessment, catalog

    def run():
        return (
            rows_key([tuple(r) for r in catalog.table_storage_stats_job(spark, sf0001).collect()]),
            rows_key([tuple(r) for r in assessment.daily_assessment_job(spark, sf0001).collect()]),
        )

    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = run()
        spark.conf.set(key, "Pacific/Kiritimati")
        assert run() == utc
    finally:
        spark.conf.set(key, before)
