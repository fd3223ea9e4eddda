"""Row count alerts against reference SQL."""

from __future__ import annotations

import pytest

from assetlens.operators.alerts import ROW_COUNT_ALERTS_SQL
from assetlens.plans.assessment import row_count_alerts_job
from compare import diff


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alerts_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert row_count_alerts_job(spark, data_dir).count() > 0
    assert diff(row_count_alerts_job(spark, data_dir), ROW_COUNT_ALERTS_SQL, data_dir) is None
