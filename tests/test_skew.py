"""Inputs where one key holds a third of all rows: results stay whole and aggregation starts in each task."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from assetlens.operators import identity as I
from assetlens.operators import storage as S
from assetlens.plans.inputs import person_staging, table_files


def hot_copies(df, hot, copies):
    """``df`` plus ``copies`` more copies of the rows matching ``hot``, built with Spark."""
    extra = df.where(hot).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy")
    return df.unionByName(extra)


def partial_before_shuffle(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange")
    return bool(re.search(r"Aggregate\(keys?=\[[^\]]*\], functions=\[[^\]]*partial_", plan[first_exchange:]))


def test_placeholder_key_holding_a_third_of_staging(spark, sf0001):
    staging = person_staging(spark, sf0001)
    placeholder = F.col("jmsfzh") == "000000000000000000"
    n, hot = staging.count(), staging.where(placeholder).count()
    skewed = hot_copies(staging, placeholder, max(1, n // (2 * hot)))
    assert skewed.where(placeholder).count() * 3 >= skewed.count()
    staged = I.stage_entities(skewed)
    assert partial_before_shuffle(staged)
    expected = I.stage_entities(staging).collect()
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, expected), key=str)
    conflicts = I.identity_attribute_conflicts(skewed)
    assert conflicts.count() == I.identity_attribute_conflicts(staging).count()


def test_table_holding_a_third_of_files(spark, sf0001):
    files = table_files(spark, sf0001)
    top = files.groupBy("table_name").count().orderBy(F.desc("count")).first()["table_name"]
    hot = F.col("table_name") == top
    n, h = files.count(), files.where(hot).count()
    copies = max(1, n // (2 * h))
    skewed = hot_copies(files, hot, copies).withColumn("file_path", F.concat("file_path", F.monotonically_increasing_id().cast("string")))
    stats = S.table_storage_stats(skewed)
    assert partial_before_shuffle(stats)
    row = stats.where(hot).first()
    base = S.table_storage_stats(files).where(hot).first()
    assert row["total_num_files"] == base["total_num_files"] * (copies + 1)
    assert row["total_file_size"] == base["total_file_size"] * (copies + 1)


def test_identical_rows_spread_when_numbered(spark):
    from assetlens.operators.identity import assign_ids

    # Made-up people: a third of the new rows are one identical NULL-key row.
    schema = "jmsfzh string, sjhm string, cysjhm string, xm string, cyxm string, hzhm string, jkkh string, jkdabh string"
    distinct = spark.range(2000).selectExpr(
        "CAST(NULL AS STRING)", "CAST(id AS STRING)", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL"
    ).toDF(*[c.split()[0] for c in schema.split(", ")])
    same = spark.range(1000).selectExpr(
        "CAST(NULL AS STRING)", "'same'", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL"
    ).toDF(*distinct.columns)
    # Small ranges are normally merged by adaptive execution; keep them apart
    # here so the split of the identical group is visible.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        numbered = assign_ids(distinct.unionByName(same), 100)
        ids = sorted(int(r["oneid"]) for r in numbered.collect())
        assert ids == list(range(101, 3101))
        same_ids = sorted(int(r["oneid"]) for r in numbered.where("sjhm = 'same'").collect())
        assert same_ids == list(range(same_ids[0], same_ids[0] + 1000))
        parts = numbered.where("sjhm = 'same'").select(F.spark_partition_id().alias("p")).distinct().count()
        assert parts > 1
    finally:
        spark.conf.set(key, before)
