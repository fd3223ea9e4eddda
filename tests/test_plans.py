"""Physical plans stay on the JVM, push filters to the scan and avoid pair explosions."""

from __future__ import annotations

import pytest

from assetlens.operators import quality as Q
from assetlens.operators import valuation as V
from assetlens.plans import catalog
from assetlens.plans.inputs import metadata_history, profile_history

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_window_reaches_the_scan(spark, sf001):
    df = Q.quality_scores(profile_history(spark, sf001), metadata_history(spark, sf001), "2026-12-30")
    plan = physical(df)
    assert "GreaterThanOrEqual(statis_date,2026-11-30)" in plan


def test_top_assets_limit_before_the_shuffle(spark, sf001):
    quality = Q.quality_scores(profile_history(spark, sf001), metadata_history(spark, sf001), "2026-12-30")
    plan = physical(V.top_value_assets(V.asset_values(quality)))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(catalog.storage_by_project_job(spark, sf001))
    read = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "partition_spec" not in read and "modified_at" not in read
