"""Profiles of day-partitioned tables that are kept current instead of computed anew.

What a day's partition holds is counted once and stored with a mark of the
files that it was read from. A further run lists the files, which costs no
scan, and reads only the days whose mark has changed. Rows of different days
always differ in the day column, so the distinct rows of a table are the sum
over its days, and the profile as of any day is a running total.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.operators.profile import profile_days, quoted
from assetlens.session import materialize
from assetlens.sources.snapshots import SnapshotStore, TableSpec
from assetlens.sources.table_files import GROUP, namespace_files

DAY_COUNTS = TableSpec(
    "table_day_counts",
    (
        ("project_name", "STRING", "project (database) holding the table"),
        ("table_name", "STRING", "name of the counted table"),
        ("statis_date", "STRING", "day of the counted rows"),
        ("files", "STRING", "mark of the files that the day was read from"),
        ("row_cnt", "BIGINT", "rows of the day"),
        ("distinct_cnt", "BIGINT", "distinct whole rows of the day"),
        ("null_cnt", "BIGINT", "NULL cells plus empty strings of the day"),
    ),
    partition_by=None,
)
DAY_KEY = ["project_name", "table_name", "statis_date"]


def day_marks(files: DataFrame) -> DataFrame:
    """For each table and day a mark that changes when a file comes, goes or is rewritten."""
    escaped = F.regexp_extract("partition_spec", r"\A[^=/]+=([^/]*)", 1)
    return files.where(F.col("partition_spec").isNotNull()).groupBy(
        "project_name", "table_name", F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))).alias("statis_date")
    ).agg(
        F.concat_ws(
            ":", F.count(F.lit(1)), F.sum("size_bytes"), F.bit_xor(F.xxhash64("file_path", "size_bytes", "modified_at"))
        ).alias("files")
    )


def refresh_day_counts(
    spark: SparkSession, database: str, tables: Mapping[str, str], store: SnapshotStore
) -> dict[str, list[str]]:
    """Bring the stored counts of ``tables`` (name to day column) up to date; returns the days read for each.

    The day column must be the table's first partition column. Days that are
    gone lose their counts. The counts are replaced after each group of
    tables, so a stopped run goes on where it was. A delivery that arrives
    while its day is read changes the mark, so the next run reads the day again.
    """
    read: dict[str, list[str]] = {}
    names = sorted(tables)
    for start in range(0, len(names), GROUP):
        group = names[start : start + GROUP]
        for name in group:
            spark.catalog.refreshTable(f"`{database}`.`{name}`")
        marks = materialize(day_marks(namespace_files(spark, database, group)))
        known = store.read(DAY_COUNTS)
        ours = (F.col("project_name") == database) & F.col("table_name").isin(group)
        changed = marks.join(known, [*DAY_KEY, "files"], "left_anti")
        days = {r[0]: sorted(r[1]) for r in changed.groupBy("table_name").agg(F.collect_list("statis_date")).collect()}
        gone = known.where(ours).join(marks, DAY_KEY, "left_anti")
        if not days and gone.isEmpty():
            continue
        current = known.where(~ours).unionByName(known.where(ours).join(marks, [*DAY_KEY, "files"], "left_semi"))
        if days:
            # counted one by one: a task that ended the counts of several tables would hold memory for each of them
            counted = reduce(DataFrame.unionByName, [
                materialize(profile_days(spark.table(f"`{database}`.`{t}`").where(quoted(tables[t]).isin(found)), t, tables[t]))
                for t, found in days.items()
            ])
            # a partition without rows is stored with zeros, so that it isn't read again
            fresh = changed.join(counted, ["table_name", "statis_date"], "left").na.fill(0)
            current = current.unionByName(fresh)
        store.replace(DAY_COUNTS, current)
        read |= days
    return read


def profiles_by_day(counts: DataFrame) -> DataFrame:
    """The profile of each table as of each of its days, that day and all earlier ones included."""
    so_far = Window.partitionBy("project_name", "table_name").orderBy("statis_date")
    totals = [F.sum(c).over(so_far).alias(c) for c in ("row_cnt", "distinct_cnt", "null_cnt")]
    return counts.where("row_cnt > 0").select("project_name", "table_name", *totals, "statis_date")


def day_profiles(spark: SparkSession, database: str, tables: Mapping[str, str], store: SnapshotStore) -> DataFrame:
    """Refresh the stored counts, then the profiles of ``tables`` as of each day."""
    refresh_day_counts(spark, database, tables, store)
    ours = (F.col("project_name") == database) & F.col("table_name").isin(list(tables))
    return profiles_by_day(store.read(DAY_COUNTS).where(ours))
