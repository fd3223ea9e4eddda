"""Storage reports and the storage stream against brute force and the batch job."""

from __future__ import annotations

import math

from assetlens.plans import assessment, catalog, streams
from compare import duck_rows, rows_key


def test_file_size_quantiles_rank_condition(spark, odd):
    got = {r["project_name"]: r for r in catalog.file_size_quantiles_job(spark, odd).collect()}
    _, rows = duck_rows(
        """SELECT project_name, list(size_bytes ORDER BY size_bytes) FROM table_files
           WHERE NOT regexp_matches(substr(file_path, instr(file_path, '/' || table_name || '/') + length(table_name) + 2), '(^|/)[_.]')
           GROUP BY 1""",
        odd,
    )
    for project, sizes in rows:
        r = got[project]
        n = len(sizes)
        assert r["data_files"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert value in sizes
            lo, hi = (q - 0.01) * n, (q + 0.01) * n
            first = sizes.index(value) + 1
            last = n - sizes[::-1].index(value)
            assert first <= math.ceil(hi) and last >= math.floor(lo), (project, q)


def test_storage_stream_equals_batch(spark, sf0001):
    streamed = rows_key([tuple(r) for r in streams.storage_stats_stream_job(spark, sf0001).collect()])
    batch = rows_key([tuple(r) for r in catalog.table_storage_stats_job(spark, sf0001).collect()])
    assert streamed == batch


def test_quality_stream_equals_backfill(spark, sf0001):
    streamed = rows_key([tuple(r) for r in streams.quality_scores_stream_job(spark, sf0001).collect()])
    batch = rows_key([tuple(r) for r in assessment.quality_backfill_job(spark, sf0001).collect()])
    assert streamed == batch
