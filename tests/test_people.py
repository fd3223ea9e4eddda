"""Person links, dated attributes, id repair and the master log against row-by-row versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest
from brute import refresh

from assetlens.operators.identity import ATTRIBUTES, MASTER_COLUMNS
from assetlens.operators.master_log import MasterLog
from assetlens.operators.mistyped import similar_ids
from assetlens.plans.identity import MASTER
from compare import diff


def test_similar_ids_meet_without_sending_a_table_to_every_task(spark):
    # ids made up for the test
    mine, known = "ABCDEFGHIJKLMNOPQR", ["ABCDEFGHIJKLMNOPQR", "BACDEFGHIJKLMNOPQR", "ABCDEFGHIJKLMNOPQX", "BACDEFGHIJKLMNOPQX", "CBADEFGHIJKLMNOPQR"]
    pairs = similar_ids(spark.createDataFrame([(mine,)], "clean string"), spark.createDataFrame([(k,) for k in known], "meant string"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["meant"], r["slip"]) for r in pairs.collect()) == [(known[0], "form"), (known[2], "character"), (known[1], "swap")]


def plain_links(records):
    """Identifier groups by union-find; ``records`` are (identifiers, oneid)."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ids, _ in records:
        for other in ids:
            low, high = sorted((find(ids[0]), find(other)))
            parent[high] = low
    members, owners = defaultdict(set), defaultdict(set)
    for ids, oneid in records:
        for i in ids:
            members[find(i)].add(i)
        if ids and oneid is not None:
            owners[find(ids[0])].add(oneid)
    return {(*i.split(":", 1), g, len(all_), len(owners[g])) for g, all_ in members.items() for i in all_}


def usable(value):
    return value is not None and value.isascii() and value.isalnum() and len(set(value)) > 1


@pytest.mark.parametrize("days_at_once", [1, 3])
def test_the_log_gives_every_day_and_goes_on_after_a_stop(spark, sf0001, tmp_path, days_at_once):
    staging = spark.read.parquet(f"{sf0001}/person_staging.parquet").where("load_date >= '2026-12-28'").cache()
    initial = spark.read.parquet(f"{sf0001}/person_master.parquet").select(*MASTER_COLUMNS)
    as_rows = lambda df: [tuple(r) for r in df.collect()]
    as_dicts = lambda rows: [dict(zip(MASTER_COLUMNS, r)) for r in rows]
    days = sorted({r[0] for r in staging.select("load_date").distinct().collect()})
    expected, current = {}, as_rows(initial)
    for day in days:
        rows = as_rows(staging.where(f"load_date = '{day}'").select("jmsfzh", *ATTRIBUTES))
        before = Counter(current)
        current = [tuple(r[c] for c in MASTER_COLUMNS) for r in refresh(as_dicts(rows), as_dicts(current), True)]
        expected[day] = Counter(current)
        expected[day, "removed"], expected[day, "added"] = before - expected[day], expected[day] - before

    log = MasterLog(spark, str(tmp_path / "log"), initial)
    log.apply(staging.where(f"load_date <= '{days[1]}'"), fold_share=0.0, days_at_once=days_at_once)
    # what a stopped run leaves behind: changes of a day that is not recorded
    log.master().limit(3).selectExpr("*", "1L as copies").write.parquet(str(tmp_path / "log" / "changes" / f"upto={days[2 if days_at_once == 1 else 3]}" / f"load_date={days[2]}"))
    log = MasterLog(spark, str(tmp_path / "log"))
    assert Counter(as_rows(log.master())) == expected[days[1]]
    log.apply(staging, days_at_once=days_at_once)
    for day in days:
        assert Counter(as_rows(log.master(day))) == expected[day]
    found = defaultdict(Counter)
    for row in log.changes().collect():
        found[row["load_date"], row["change"]][tuple(row)[2:]] += 1
    assert all(found[day, change] == expected[day, change] for day in days for change in ("removed", "added"))
    counts = {r["load_date"]: (r["rows"], r["seconds"] > 0) for r in log.applied().collect()}
    assert counts == {d: (staging.where(f"load_date = '{d}'").count(), True) for d in days}
    with pytest.raises(ValueError, match="cannot be applied after"):
        log.apply(staging.limit(1).selectExpr("* except (load_date)", "'2020-01-01' as load_date"))
