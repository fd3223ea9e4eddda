"""Days on which a table's row count breaks with its own recent past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_DAYS = 30
#: Fewer days say too little about what is usual.
LEAST_DAYS = 7
#: Times the usual distance from the median that a count may lie away from it.
TOLERANCE = 5

ROW_COUNT_ALERTS_SQL = """
WITH counts AS (
  SELECT project_name, table_name, statis_date, max({'r': row_cnt, 'd': distinct_cnt, 'n': null_cnt}).r AS row_cnt
  FROM profile_history GROUP BY 1, 2, 3
),
history AS (
  SELECT a.*, b.row_cnt AS earlier FROM counts a JOIN counts b USING (project_name, table_name)
  WHERE b.statis_date::DATE BETWEEN a.statis_date::DATE - 30 AND a.statis_date::DATE - 1
),
medians AS (SELECT *, median(earlier) OVER (PARTITION BY project_name, table_name, statis_date) AS usual FROM history)
SELECT project_name, table_name, statis_date, row_cnt, usual, median(abs(earlier - usual)) AS spread
FROM medians GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 7 AND abs(row_cnt - usual) > 5 * median(abs(earlier - usual))
"""


def median_of(values: Column) -> Column:
    """The median of an array; between two middle values, their mean."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda i: F.get(ordered, F.floor(i / 2).cast("int")).cast("double")
    return (middle(n - 1) + middle(n)) / 2


def row_count_alerts(profile: DataFrame) -> DataFrame:
    """Table days whose ``row_cnt`` lies far from the median of the 30 days before.

    Far is more than five times the median distance (``spread``) of those days
    from their median (``usual``). Of repeated snapshots of a day the greatest
    counts. Later days never change the verdict on an earlier one.
    """
    key = ["project_name", "table_name", "statis_date"]
    counts = profile.groupBy(*key).agg(F.max(F.struct("row_cnt", "distinct_cnt", "null_cnt"))["row_cnt"].alias("row_cnt"))
    before = Window.partitionBy(*key[:2]).orderBy(F.unix_date(F.to_date("statis_date"))).rangeBetween(-HISTORY_DAYS, -1)
    found = counts.withColumn("earlier", F.collect_list("row_cnt").over(before)).where(F.size("earlier") >= LEAST_DAYS)
    found = found.withColumn("usual", median_of(F.col("earlier")))
    found = found.withColumn("spread", median_of(F.transform("earlier", lambda n: F.abs(n - F.col("usual")))))
    return found.where(F.abs(F.col("row_cnt") - F.col("usual")) > TOLERANCE * F.col("spread")).drop("earlier")
