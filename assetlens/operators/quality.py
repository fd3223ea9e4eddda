"""Quality scores from stored profile and metadata snapshots.

Snapshot tables may hold several rows for one table and day (reruns that
appended instead of replacing); :func:`latest_version` keeps one, the
greatest. Completeness and uniqueness come from the day's profile, stability
from the row-count history inside a window of days, timeliness from the
newest file against the rhythm the table's name declares.

The backfill scores every day in one job: a range window over each table's
days gives every day its own trailing history, so the cost is one pass over
the history rather than one job per day.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlens.functions.dates import day_number
from assetlens.functions.scores import (
    DEFAULT_SUFFIX_CODES,
    declared_frequency,
    null_score,
    stability_score,
    timeliness_band,
    timeliness_score,
    uniqueness_score,
    update_lag_days,
)
from assetlens.sources.snapshots import check_date

KEY = ["project_name", "table_name"]
DAY_KEY = KEY + ["statis_date"]
DEFAULT_WINDOW_DAYS = 30
QUALITY_COLUMNS = KEY + ["null_score", "uniq_score", "stab_score", "time_score", "statis_date"]


def days_before(day: str, n: int) -> str:
    """The ``yyyy-MM-dd`` key ``n`` days before ``day``."""
    return (date.fromisoformat(check_date(day)) - timedelta(days=n)).isoformat()


def latest_version(snapshots: DataFrame, key: list[str] = DAY_KEY) -> DataFrame:
    """One row per ``key``: repeated rows count once, differing ones keep the greatest.

    Rows are compared column by column from the left, NULL lowest. The
    aggregate is combined inside each task first, so many copies of one key
    cost little shuffle.
    """
    rest = [c for c in snapshots.columns if c not in key]
    if not rest:
        return snapshots.select(*key).distinct()
    return (
        snapshots.groupBy(*key)
        .agg(F.max(F.struct(*rest)).alias("_v"))
        .select(*key, *[F.col("_v")[c].alias(c) for c in rest])
        .select(*snapshots.columns)
    )


def in_window(day: str, window_days: int | None) -> Column:
    """Rows dated from ``window_days`` before ``day`` up to ``day``.

    ``None`` takes every stored day, later ones included, as the historical
    job did.
    """
    n = day_number("statis_date")
    upper = F.unix_date(F.to_date(F.lit(check_date(day))))
    if window_days is None:
        return F.lit(True)
    # Well-formed keys sort like their days, so the plain string bounds are
    # implied by the parsed ones; unlike them, they reach the Parquet reader
    # (and partition pruning) as pushed filters.
    text = F.col("statis_date")
    pushable = (text >= F.lit(days_before(day, window_days))) & (text <= F.lit(day))
    return pushable & n.between(upper - F.lit(window_days), upper)


def history_stats(profile: DataFrame, day: str, window_days: int | None = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """``project_name, table_name, days, mean, stddev`` of deduplicated row counts in the window."""
    rows = latest_version(profile.where(in_window(day, window_days)))
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.avg(F.col("row_cnt").cast("double")).alias("mean"),
        F.stddev_pop(F.col("row_cnt").cast("double")).alias("stddev"),
    )


def stability_scores(profile: DataFrame, day: str, window_days: int | None = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """``project_name, table_name, stab_score`` for tables with history in the window."""
    return history_stats(profile, day, window_days).select(
        *KEY, stability_score("stddev", "mean").alias("stab_score")
    )


def _day_metadata(metadata: DataFrame, day: str) -> DataFrame:
    return latest_version(metadata.where(F.col("statis_date") == F.lit(check_date(day))))


def _with_timeliness(metadata: DataFrame, suffixes: Mapping[str, int] = DEFAULT_SUFFIX_CODES) -> DataFrame:
    lag = update_lag_days("last_update_time", F.col("statis_date"))
    return (
        metadata.withColumn("freq", declared_frequency("table_name", suffixes))
        .withColumn("act_freq", lag)
        .withColumn("band", timeliness_band("act_freq"))
        .withColumn("time_score", timeliness_score("band", "freq"))
    )


def timeliness_scores(
    metadata: DataFrame, day: str, suffixes: Mapping[str, int] = DEFAULT_SUFFIX_CODES
) -> DataFrame:
    """``project_name, table_name, freq, act_freq, time_score`` for the day's metadata rows.

    ``suffixes`` maps name endings to rhythm codes (add ``{"_q": 50}`` for
    quarterly tables); other names are code 80.
    """
    return _with_timeliness(_day_metadata(metadata, day), suffixes).select(
        *KEY, "freq", "act_freq", "time_score"
    )


def stale_tables(metadata: DataFrame, day: str, suffixes: Mapping[str, int] = DEFAULT_SUFFIX_CODES) -> DataFrame:
    """Tables whose update lag falls in a later band than their declared rhythm."""
    scored = _with_timeliness(_day_metadata(metadata, day), suffixes)
    return scored.where(F.col("band") > F.col("freq")).select(
        *KEY, "owner", "freq", "band", "act_freq"
    )


def completeness_uniqueness_scores(profile: DataFrame, metadata: DataFrame, day: str) -> DataFrame:
    """``null_score`` and ``uniq_score`` of tables with both snapshots on the day."""
    prof = latest_version(profile.where(F.col("statis_date") == F.lit(check_date(day))))
    meta = _day_metadata(metadata, day)
    return prof.join(meta, DAY_KEY).select(
        *KEY,
        null_score("null_cnt", "row_cnt", "cols_cnt").alias("null_score"),
        uniqueness_score("distinct_cnt", "row_cnt").alias("uniq_score"),
    )


def _score(paired: DataFrame, suffixes: Mapping[str, int] = DEFAULT_SUFFIX_CODES) -> DataFrame:
    """Quality columns from paired rows carrying history ``mean`` and ``stddev``."""
    lag = update_lag_days("last_update_time", F.col("statis_date"))
    band = timeliness_band(lag)
    return paired.select(
        *KEY,
        null_score("null_cnt", "row_cnt", "cols_cnt").alias("null_score"),
        uniqueness_score("distinct_cnt", "row_cnt").alias("uniq_score"),
        stability_score("stddev", "mean").alias("stab_score"),
        timeliness_score(band, declared_frequency("table_name", suffixes)).alias("time_score"),
        "statis_date",
    )


_PROFILE_COLS = DAY_KEY + ["row_cnt", "distinct_cnt", "null_cnt"]
_META_COLS = DAY_KEY + ["cols_cnt", "last_update_time"]


def quality_scores(
    profile: DataFrame,
    metadata: DataFrame,
    day: str,
    window_days: int | None = DEFAULT_WINDOW_DAYS,
    suffixes: Mapping[str, int] = DEFAULT_SUFFIX_CODES,
) -> DataFrame:
    """The quality snapshot of ``day``.

    Profile and metadata rows of the day are paired by table; a table lacking
    either is left out. Stability uses the table's row counts from
    ``window_days`` before the day up to the day; ``None`` uses every stored
    day, later ones included (see :func:`quality_scores_all_history`).
    """
    history = latest_version(profile.where(in_window(day, window_days)).select(*_PROFILE_COLS))
    per_table = Window.partitionBy(*KEY)
    prof = (
        history.withColumn("mean", F.avg(F.col("row_cnt").cast("double")).over(per_table))
        .withColumn("stddev", F.stddev_pop(F.col("row_cnt").cast("double")).over(per_table))
        .where(F.col("statis_date") == F.lit(day))
    )
    # Copies are compared as whole rows before the scored columns are taken.
    meta = _day_metadata(metadata, day).select(*_META_COLS)
    return _score(prof.join(meta, DAY_KEY), suffixes)


def quality_scores_all_history(profile: DataFrame, metadata: DataFrame, day: str) -> DataFrame:
    """Quality of ``day`` where stability uses every stored day of the table, later ones too."""
    return quality_scores(profile, metadata, day, window_days=None)


def quality_backfill(
    profile: DataFrame,
    metadata: DataFrame,
    window_days: int = DEFAULT_WINDOW_DAYS,
    suffixes: Mapping[str, int] = DEFAULT_SUFFIX_CODES,
) -> DataFrame:
    """Quality scores of every day that has metadata, each with its own trailing window.

    The range window orders each table's days by day number and takes the
    rows from ``window_days`` before up to the row's own day, never later.
    """
    history = latest_version(profile.select(*_PROFILE_COLS)).withColumn(
        "_day", day_number("statis_date")
    ).where(F.col("_day").isNotNull())
    trailing = Window.partitionBy(*KEY).orderBy("_day").rangeBetween(-window_days, 0)
    prof = history.withColumn("mean", F.avg(F.col("row_cnt").cast("double")).over(trailing)).withColumn(
        "stddev", F.stddev_pop(F.col("row_cnt").cast("double")).over(trailing)
    )
    meta = latest_version(metadata).select(*_META_COLS)
    return _score(prof.join(meta, DAY_KEY), suffixes)


def unpaired_snapshot_tables(profile: DataFrame, metadata: DataFrame, day: str) -> DataFrame:
    """Tables with only a profile (``missing = 'metadata'``) or only metadata on the day."""
    on_day = F.col("statis_date") == F.lit(check_date(day))
    prof = profile.where(on_day).select(*KEY).distinct().withColumn("_p", F.lit(True))
    meta = metadata.where(on_day).select(*KEY).distinct().withColumn("_m", F.lit(True))
    both = prof.join(meta, KEY, "full")
    return both.where(F.col("_p").isNull() | F.col("_m").isNull()).select(
        *KEY, F.when(F.col("_m").isNull(), F.lit("metadata")).otherwise(F.lit("profile")).alias("missing")
    )


def snapshot_rerun_conflicts(profile: DataFrame) -> DataFrame:
    """Table days stored more than once, with how many copies and how many versions."""
    return (
        profile.groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.count_distinct(F.struct("row_cnt", "distinct_cnt", "null_cnt")).cast("long").alias("versions"),
            F.min("row_cnt").alias("min_row_cnt"),
            F.max("row_cnt").alias("max_row_cnt"),
        )
        .where(F.col("copies") >= 2)
    )


def row_count_day_changes(profile: DataFrame) -> DataFrame:
    """Each deduplicated profile row against the table's latest earlier day.

    Missing days are skipped, not filled; the first day of a table has no row.
    """
    rows = latest_version(profile.select(*_PROFILE_COLS)).withColumn("_day", day_number("statis_date"))
    order = Window.partitionBy(*KEY).orderBy("_day", "statis_date")
    with_prev = rows.withColumn("prev_date", F.lag("statis_date").over(order)).withColumn(
        "prev_row_cnt", F.lag("row_cnt").over(order)
    )
    return with_prev.where(F.col("prev_date").isNotNull()).select(
        *DAY_KEY,
        "prev_date",
        "row_cnt",
        "prev_row_cnt",
        (F.col("row_cnt") - F.col("prev_row_cnt")).alias("delta"),
        F.try_divide(F.col("row_cnt").cast("double"), F.col("prev_row_cnt").cast("double")).alias("ratio"),
    )


# A score that falls by at least this much from the table's previous scored
# day is reported as a regression.
REGRESSION_DROP = 0.1
SCORES = ("null_score", "uniq_score", "stab_score", "time_score")


def quality_regressions(quality: DataFrame, drop: float = REGRESSION_DROP) -> DataFrame:
    """Scores that fell by at least ``drop`` since the table's previous scored day.

    ``null_score`` is a missing-cell share, so for it a rise is the
    regression. One row per table, day and regressed score, with the
    previous day, both values and the change. The window runs over each
    table's scored days only.
    """
    order = Window.partitionBy(*KEY).orderBy(day_number("statis_date"), "statis_date")
    with_prev = quality.withColumn("prev_date", F.lag("statis_date").over(order))
    for c in SCORES:
        with_prev = with_prev.withColumn(f"_prev_{c}", F.lag(c).over(order))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("score"),
                F.col(f"_prev_{c}").alias("prev_value"),
                F.col(c).alias("value"),
                (F.col(c) - F.col(f"_prev_{c}")).alias("delta"),
            )
            for c in SCORES
        ]
    )
    rows = with_prev.where(F.col("prev_date").isNotNull()).select(*KEY, "statis_date", "prev_date", F.inline(cells))
    worse = F.when(F.col("score") == "null_score", F.col("delta") >= F.lit(drop)).otherwise(F.col("delta") <= F.lit(-drop))
    return rows.where(worse)


def owner_quality_summary(profile: DataFrame, metadata: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per owner and day: scored tables and their mean quality scores.

    Scores are the backfill's; each table's owner is the one of its
    deduplicated metadata row that day. NULL and '' owners are groups of
    their own. The owner join is on the day key, one row per table and day
    on both sides.
    """
    scores = quality_backfill(profile, metadata, window_days)
    owners = latest_version(metadata).select(*DAY_KEY, "owner")
    return (
        scores.join(owners, DAY_KEY)
        .groupBy("owner", "statis_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("tables"),
            F.avg("null_score").alias("avg_null_score"),
            F.avg("uniq_score").alias("avg_uniq_score"),
            F.avg("stab_score").alias("avg_stab_score"),
            F.avg("time_score").alias("avg_time_score"),
        )
    )
