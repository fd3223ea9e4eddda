"""Identity jobs against a row-by-row statement of the rules, including resumption after a stop."""

from __future__ import annotations

import glob
import os

import pytest

from assetlens.operators import identity as I
from assetlens.plans import identity as J
from assetlens.plans.inputs import person_master, person_staging
from assetlens.plans.streams import STAGING_SCHEMA, identity_upsert_stream_job
from assetlens.streaming.identity_stream import current_master, start_identity_upserts
from brute import refresh, refresh_by_load_date

COLS = ["jmsfzh", "sjhm", "cysjhm", "xm", "cyxm", "hzhm", "jkkh", "jkdabh", "oneid"]


def _order(row):
    return tuple((v is None, v or "") for v in row)


def as_rows(df):
    return sorted((tuple(r[c] for c in COLS) for r in df.collect()), key=_order)


def plain(rows):
    return sorted((tuple(r[c] for c in COLS) for r in rows), key=_order)


def dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("keep_absent", [False, True])
def test_refresh_matches_rules_sf0001(spark, sf0001, keep_absent):
    staging, master = person_staging(spark, sf0001), person_master(spark, sf0001)
    got = as_rows(I.refresh_identities(staging, master, keep_absent=keep_absent))
    assert got == plain(refresh(dicts(staging), dicts(master), keep_absent))


def test_refresh_by_load_date_matches_rules_sf0001(spark, sf0001, store):
    staging, master = person_staging(spark, sf0001), person_master(spark, sf0001)
    got = as_rows(J.apply_load_dates(store, staging, master))
    assert got == plain(refresh_by_load_date(dicts(staging), dicts(master)))


def test_refresh_by_load_date_resumes_after_a_stop(spark, sf0001, store):
    staging, master = person_staging(spark, sf0001), person_master(spark, sf0001)
    days = J.load_days(staging)
    first = staging.where(staging.load_date <= days[len(days) // 2])
    J.apply_load_dates(store, first, master)
    assert J.last_applied_load_date(store) == days[len(days) // 2]
    resumed = as_rows(J.apply_load_dates(store, staging, master))
    assert resumed == plain(refresh_by_load_date(dicts(staging), dicts(master)))


def test_upsert_stream_equals_load_day_steps(spark, sf0001):
    staging, master = person_staging(spark, sf0001), person_master(spark, sf0001)
    assert as_rows(identity_upsert_stream_job(spark, sf0001)) == plain(
        refresh_by_load_date(dicts(staging), dicts(master))
    )


def test_refresh_job_replaces_master_and_is_rerunnable(spark, sf0001, store):
    J.seed_master(store, person_master(spark, sf0001))
    staging = person_staging(spark, sf0001)
    once = as_rows(J.refresh_master(store, staging))
    assert as_rows(store.read(J.MASTER)) == once
    again = as_rows(J.refresh_master(store, staging))
    assert {r[0] for r in again} == {r[0] for r in once}


def test_ids_do_not_depend_on_partitioning(spark, sf0001):
    staging, master = person_staging(spark, sf0001), person_master(spark, sf0001)
    a = as_rows(I.refresh_identities(staging.repartition(1), master))
    b = as_rows(I.refresh_identities(staging.repartition(7), master.repartition(3)))
    assert a == b


def test_second_refresh_keeps_the_ids_of_the_first(spark, sf0001, store):
    first = J.refresh_job(spark, sf0001, store=store).where("jmsfzh is not null").select("jmsfzh", "oneid")
    first = sorted(map(tuple, first.collect()))
    second = J.refresh_job(spark, sf0001, store=store).where("jmsfzh is not null").select("jmsfzh", "oneid")
    assert sorted(map(tuple, second.collect())) == first


def test_rows_without_a_load_day_are_refused(spark):
    staging = spark.createDataFrame([("2026-01-01",), (None,)], "load_date string")
    with pytest.raises(ValueError, match="without a load_date"):
        J.load_days(staging)


def stored_bytes(store):
    folder = store.location.removeprefix("file:")
    return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True))


@pytest.mark.parametrize("streamed", [False, True])
def test_a_day_stores_what_it_changes_and_not_the_whole_master(spark, store, tmp_path, streamed):
    master = spark.range(20000).selectExpr("sha2(string(id), 256) as jmsfzh", *["string(null) as " + c for c in COLS[1:-1]], "string(id + 1) as oneid")
    rows = [("k", None, None, f"name {d}", None, None, None, None, f"2026-01-{d:02d}", "s") for d in range(1, 7)]
    spark.createDataFrame(rows, STAGING_SCHEMA).write.parquet(str(tmp_path / "staging"))
    if streamed:
        staging = spark.readStream.schema(STAGING_SCHEMA).parquet(str(tmp_path / "staging"))
        start_identity_upserts(staging, store, master, str(tmp_path / "checkpoint")).awaitTermination()
        result = current_master(spark, store)
    else:
        result = J.apply_load_dates(store, spark.read.parquet(str(tmp_path / "staging")), master)
    assert result.where("jmsfzh = 'k'").select("xm", "oneid").collect() == [("name 6", "20001")] and result.count() == 20001
    master.write.parquet(str(tmp_path / "master"))
    once = sum(os.path.getsize(f) for f in glob.glob(str(tmp_path / "master" / "*.parquet")))
    assert stored_bytes(store) < 3 * once
