"""Attributes settled by trust in their sources, against the same rounds over single claims."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest

from assetlens.operators.identity import ATTRIBUTES
from assetlens.operators.trust import claim_groups, source_trust, trusted_attributes


def settled(rows):
    """Best values and source trusts; ``rows`` are dictionaries of staged rows."""
    claims = defaultdict(lambda: defaultdict(set))
    for row in rows:
        if row["jmsfzh"] is not None and len(set(row["jmsfzh"])) > 1:
            for a in ATTRIBUTES:
                if row[a]:
                    claims[row["jmsfzh"], a][row[a]].add(row["src_system"])
    trust = defaultdict(lambda: 1.0)

    def supports():
        for group, values in claims.items():
            total = sum(trust[s] for sources in values.values() for s in sources)
            yield group, {v: sum(trust[s] for s in sources) / total for v, sources in values.items()}

    for _ in range(20):
        found = defaultdict(list)
        for group, values in supports():
            for value, support in values.items():
                for s in claims[group][value]:
                    found[s].append(support)
        trust.update({s: sum(x) / len(x) for s, x in found.items()})
    best = {}
    for group, values in supports():
        value = max(v for v, x in values.items() if x > max(values.values()) - 1e-9)
        best[group] = (value, pytest.approx(values[value]), len(claims[group][value]))
    return best, dict(trust)


def test_a_key_with_very_many_values_stays_one_short_row(spark):
    schema = "jmsfzh string, xm string, src_system string"
    rows = [("k1", f"n{i:05}", "ab"[i % 2]) for i in range(5000)] + [("k2", "x", "a"), ("k2", "y", "b"), ("k2", "y", "c"), ("00", "z", "a"), (None, "z", "a")]
    groups = claim_groups(spark.createDataFrame(rows * 2, schema), attrs=["xm"])
    assert {r["jmsfzh"]: [(x["sources"], x["n"]) for x in r["rivals"]] for r in groups.collect()} == {
        "k1": [(["a"], 2500), (["b"], 2500)], "k2": [(["a"], 1), (["b", "c"], 1)],
    }
    best = {r["jmsfzh"]: (r["value"], r["sources"]) for r in trusted_attributes(groups, source_trust(groups)).collect()}
    assert best["k2"] == ("y", 2) and best["k1"][1] == 1


def test_no_claims_give_no_rows(spark):
    groups = claim_groups(spark.createDataFrame([("k1", "", "a")], "jmsfzh string, xm string, src_system string"), attrs=["xm"])
    assert source_trust(groups) == {} and trusted_attributes(groups, {}).isEmpty()
