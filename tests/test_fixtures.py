"""Hand-sized goldens and boundary cases, with expected values worked out from the formulas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assetlens.functions.arrays import weighted_terms
from assetlens.functions.scores import declared_frequency, timeliness_band
from assetlens.operators import features as FE
from assetlens.operators import identity as I
from assetlens.operators import quality as Q
from assetlens.operators import valuation as V
from assetlens.sources.snapshots import PROFILE

DAY = "2024-01-30"
MIDNIGHT = 1706572800  # 2024-01-30 00:00 UTC


def by_table(df, *cols):
    return {r["table_name"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_declared_frequency_is_a_literal_suffix(spark):
    df = spark.createDataFrame([("a_d",), ("a_w",), ("a_m",), ("a_q",), ("abd",), ("x_D",), (None,)], "n string")
    assert [r[0] for r in df.select(declared_frequency("n")).collect()] == [10, 20, 30, 80, 80, 80, 80]


def test_history_window_bounds(spark):
    rows = [("p", "t", n, 0, 0, d) for n, d in [(1, "2024-01-15"), (2, "2024-01-16"), (3, "2024-02-15"), (9, "2024-02-16")]]
    profile = spark.createDataFrame(rows, PROFILE.column_names)
    windowed = Q.history_stats(profile, "2024-02-15").first()
    assert windowed["days"] == 2 and windowed["mean"] == pytest.approx(2.5)
    assert Q.history_stats(profile, "2024-02-15", window_days=None).first()["days"] == 4


def test_timeliness_bands(spark):
    lags = [1.0, 1.01, 7.0, 7.01, 30.99, 31.0, 90.99, 91.0, None]
    df = spark.createDataFrame([(x,) for x in lags], "lag double")
    assert [r[0] for r in df.select(timeliness_band("lag")).collect()] == [10, 20, 20, 30, 30, 50, 50, 80, 80]


def test_equal_weights_for_one_row_or_equal_rows(spark):
    one = spark.createDataFrame([("p", "a", 0.2, 0.5, 0.7, "d")], "project_name string, table_name string, null_score double, stab_score double, uniq_score double, statis_date string")
    same = one.unionByName(one.withColumn("table_name", F.lit("b")))
    for df in (one, same):
        assert [r["weight"] for r in V.entropy_weights(df).collect()] == pytest.approx([1 / 3] * 3)


def test_all_zero_criterion_gets_no_weight(spark):
    df = spark.createDataFrame(
        [("p", "a", 0.0, 0.5, 0.7, "d"), ("p", "b", 0.0, 0.9, 0.1, "d"), ("p", "c", 0.0, 0.2, 0.4, "d")],
        "project_name string, table_name string, null_score double, stab_score double, uniq_score double, statis_date string",
    )
    w = {r["criterion"]: r["weight"] for r in V.entropy_weights(df).collect()}
    assert w["null_score"] == 0.0
    assert sum(w.values()) == pytest.approx(1.0)


def test_weights_ignore_scale_of_a_criterion(spark):
    base = [("p", "a", 0.1, 0.5, 0.7, "d"), ("p", "b", 0.3, 0.9, 0.1, "d"), ("p", "c", 0.05, 0.2, 0.4, "d")]
    schema = "project_name string, table_name string, null_score double, stab_score double, uniq_score double, statis_date string"
    w1 = [r["weight"] for r in V.entropy_weights(spark.createDataFrame(base, schema)).orderBy("criterion").collect()]
    scaled = [(p, t, n * 7, s, u, d) for p, t, n, s, u, d in base]
    w2 = [r["weight"] for r in V.entropy_weights(spark.createDataFrame(scaled, schema)).orderBy("criterion").collect()]
    assert w1 == pytest.approx(w2)


PEOPLE = "jmsfzh string, sjhm string, cysjhm string, xm string, cyxm string, hzhm string, jkkh string, jkdabh string"


def person(key, sjhm=None, xm=None, oneid=None):
    row = (key, sjhm, None, xm, None, None, None, None)
    return row if oneid is None else row + (oneid,)


def test_merge_keeps_old_value_for_null_and_takes_empty(spark):
    master = spark.createDataFrame([person("k1", "111", "Ann", "7")], PEOPLE + ", oneid string")
    staging = spark.createDataFrame([person("k1", None, "")], PEOPLE)
    merged = I.merge_known_entities(I.stage_entities(staging), master).first()
    assert (merged["sjhm"], merged["xm"], merged["oneid"]) == ("111", "", "7")


def test_refresh_repeated_null_and_empty_master(spark):
    empty = spark.createDataFrame([], PEOPLE + ", oneid string")
    # Made-up people for the test.
    staging = spark.createDataFrame(
        [person("k2", "1"), person("k2", "2"), person(None, "9"), person(None, "8"), person("k1")], PEOPLE
    )
    out = {(r["jmsfzh"], r["sjhm"]): r["oneid"] for r in I.refresh_identities(staging, empty).collect()}
    assert out == {("k1", None): "1", ("k2", "2"): "2", (None, "8"): "3", (None, "9"): "4"}


def test_ids_follow_the_largest_numeric_id(spark):
    master = spark.createDataFrame([person("a", oneid="9"), person("b", oneid="10")], PEOPLE + ", oneid string")
    staging = spark.createDataFrame([person("c"), person("a")], PEOPLE)
    out = {r["jmsfzh"]: r["oneid"] for r in I.refresh_identities(staging, master).collect()}
    assert out == {"a": "9", "c": "11"}


def test_bucketize_bounds(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (15.0,), (20.0,), (float("inf"),), (None,)], "v double")
    assert [r[0] for r in FE.bucketize(df, "v", [10, 20]).collect()] == [0.0, 1.0, 1.0, 2.0, 2.0, None]


def test_bucketize_rejects_nan(spark):
    df = spark.createDataFrame([(float("nan"),)], "v double")
    with pytest.raises(Exception):
        FE.bucketize(df, "v", [10, 20]).collect()


def test_smoothing_keeps_the_sum(spark):
    df = spark.createDataFrame([(1, -3.0), (2, 1.0), (3, 4.0), (4, None), (5, 12.0), (6, 30.0)], "k int, v double")
    out = FE.smooth_by_bin_mean(df, "v", [0, 10]).orderBy("k").collect()
    assert [r["v"] for r in out] == [-3.0, 2.5, 2.5, None, 21.0, 21.0]


def test_min_max_scaling_constant_column(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (5.0, 7.0)], "a double, b double")
    got = [r["norm_features"] for r in FE.min_max_scale(df, ["a", "b"]).orderBy("a").collect()]
    assert got == [[0.0, 0.5], [0.25, 0.5], [1.0, 0.5]]


def test_class_entropy_examples(spark):
    df = spark.createDataFrame(
        [("g1", "a"), ("g1", "b"), ("g2", "a"), ("g2", "a"), ("g2", "a"), ("g2", "b"), ("g3", None)], "g string, c string"
    )
    got = {r["g"]: r["entropy"] for r in FE.class_entropy(df, "c", by=["g"]).collect()}
    assert got["g1"] == pytest.approx(1.0)
    assert got["g2"] == pytest.approx(0.811278, abs=1e-6)
    assert got["g3"] == 0.0


def test_weighted_terms(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([4.0],), ([],), (None,)], "e array<double>")
    prod = [r[0] for r in df.select(weighted_terms("e", [0.5, 0.25])).collect()]
    add = [r[0] for r in df.select(weighted_terms("e", [0.5, 0.25], op="add")).collect()]
    assert prod == [[0.5, 0.5], [2.0], [], None]
    assert add[0] == [1.5, 2.25]


def test_snapshot_day_replaces_only_its_day(spark, store):
    def row(n):
        schema = "project_name string, table_name string, row_cnt long, distinct_cnt long, null_cnt long"
        return spark.createDataFrame([("p", "t", n, n, 0)], schema)

    store.write_day(PROFILE, row(1), "2024-01-01")
    store.write_day(PROFILE, row(2), "2024-01-02")
    store.write_day(PROFILE, row(3), "2024-01-02")
    got = sorted((r["statis_date"], r["row_cnt"]) for r in store.read(PROFILE).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 3)]


def test_bad_run_date_is_rejected(spark, store):
    with pytest.raises(ValueError):
        store.read_day(PROFILE, "2024-1-2")


def test_class_entropy_from_counts(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 1), ("b", "x", 3), ("b", "y", 1), ("c", "x", 0), ("c", "y", 0)],
        "g string, c string, k long",
    )
    got = {r["g"]: r["entropy"] for r in FE.class_entropy(df, "c", by=["g"], count_col="k").collect()}
    assert got["a"] == pytest.approx(1.0)
    assert got["b"] == pytest.approx(0.811278, abs=1e-6)
    assert got["c"] == 0.0


def test_values_accept_other_criteria(spark):
    schema = "project_name string, table_name string, null_score double, stab_score double, uniq_score double, statis_date string"
    df = spark.createDataFrame(
        [("p", "a", 0.1, 0.5, 0.7, "d"), ("p", "b", 0.3, 0.9, 0.1, "d"), ("p", "c", 0.05, 0.2, 0.4, "d")], schema
    ).withColumn("completeness", 1 - F.col("null_score"))
    criteria = ("completeness", "stab_score", "uniq_score")
    w = [r["weight"] for r in V.entropy_weights(df, criteria=criteria).collect()]
    assert sum(w) == pytest.approx(1.0) and all(x >= 0 for x in w)
    values = V.asset_values(df, criteria=criteria).collect()
    assert len(values) == 3


def test_differing_copies_keep_the_greatest_whole_row(spark):
    profile = spark.createDataFrame([("p", "t_x", 10, 10, 5, DAY)], PROFILE.column_names)
    metadata = spark.createDataFrame(
        [
            ("p", "t_x", "b_owner", "false", 1, 0, 0, 0, MIDNIGHT, DAY),
            ("p", "t_x", "a_owner", "false", 10, 0, 0, 0, MIDNIGHT, DAY),
        ],
        "project_name string, table_name string, owner string, partitioned string, cols_cnt int, "
        "total_num_files bigint, total_file_size bigint, last_access_time bigint, last_update_time bigint, "
        "statis_date string",
    )
    # The owner column comes first, so the copy with owner 'b_owner' (1 column) wins.
    for scored in (Q.quality_scores(profile, metadata, DAY), Q.quality_backfill(profile, metadata)):
        assert scored.first()["null_score"] == pytest.approx(0.5)


def test_differing_profile_copies_keep_the_greatest(spark):
    profile = spark.createDataFrame(
        [("p", "t_x", 10, 5, 9, DAY), ("p", "t_x", 10, 7, 0, DAY), ("p", "t_x", 9, 9, 9, DAY)],
        PROFILE.column_names,
    )
    metadata = spark.createDataFrame(
        [("p", "t_x", 1, MIDNIGHT, DAY)],
        "project_name string, table_name string, cols_cnt int, last_update_time bigint, statis_date string",
    )
    row = Q.quality_scores(profile, metadata, DAY).first()
    assert (row["uniq_score"], row["null_score"]) == (pytest.approx(0.7), pytest.approx(0.0))


def test_ids_beyond_64_bits(spark):
    big = str(2**70)
    master = spark.createDataFrame([person("a", oneid=big)], PEOPLE + ", oneid string")
    staging = spark.createDataFrame([person("b")], PEOPLE)
    out = {r["jmsfzh"]: r["oneid"] for r in I.refresh_identities(staging, master).collect()}
    assert out == {"b": str(2**70 + 1)}


def test_shares_in_both_modes(spark):
    schema = "project_name string, table_name string, null_score double, stab_score double, uniq_score double, statis_date string"
    df = spark.createDataFrame([("p", "a", 1.0, 2.0, 3.0, "d"), ("p", "b", 3.0, 4.0, 1.0, "d")], schema)
    own = {r["table_name"]: r for r in V.criterion_shares(df).collect()}
    first = {r["table_name"]: r for r in V.criterion_shares(df, denominator="first").collect()}
    assert (own["a"]["p_null"], own["a"]["p_stab"], own["a"]["p_uniq"]) == pytest.approx((0.25, 1 / 3, 0.75))
    assert (first["a"]["p_null"], first["a"]["p_stab"], first["a"]["p_uniq"]) == pytest.approx((0.25, 0.5, 0.75))
    assert (first["b"]["p_null"], first["b"]["p_stab"], first["b"]["p_uniq"]) == pytest.approx((0.75, 1.0, 0.25))


def test_callers_may_add_rhythm_suffixes(spark):
    metadata = spark.createDataFrame(
        [("p", "sales_q", 1, MIDNIGHT - 60 * 86400, DAY)],
        "project_name string, table_name string, cols_cnt int, last_update_time bigint, statis_date string",
    )
    default = Q.timeliness_scores(metadata, DAY).first()
    quarterly = Q.timeliness_scores(metadata, DAY, suffixes={"_d": 10, "_w": 20, "_m": 30, "_q": 50}).first()
    assert (default["freq"], default["time_score"]) == (80, pytest.approx(1.3))
    assert (quarterly["freq"], quarterly["time_score"]) == (50, pytest.approx(1.0))
