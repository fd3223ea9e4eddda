"""Daily assessment: metadata, quality and value snapshots, stored by day.

Each step reads the stored result of the step before it, so a run that
stops midway is resumed by running the same day again: every write replaces
only that day's partition, and other days are never touched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.dates import parse_snapshot_date
from assetlens.functions.scores import declared_frequency
from assetlens.operators.alerts import row_count_alerts
from assetlens.operators import metadata as M
from assetlens.operators import quality as Q
from assetlens.operators import valuation as V
from assetlens.plans.inputs import (
    capture_day,
    catalog_lines,
    default_store,
    latest_metadata_day,
    metadata_history,
    profile_history,
    table_files,
)
from assetlens.plans.profiling import profile_in_batches
from assetlens.sources.catalog_description import describe_namespace
from assetlens.sources.datasets import scan_tables
from assetlens.sources.snapshots import METADATA, PROFILE, QUALITY, SNAPSHOT_TABLES, VALUE, SnapshotStore
from assetlens.sources.table_files import namespace_files, with_file_lines

STEPS = ("quality", "value")


def run_assessment(
    profile: DataFrame,
    metadata: DataFrame,
    day: str,
    store: SnapshotStore,
    steps: tuple[str, ...] = STEPS,
    window_days: int | None = Q.DEFAULT_WINDOW_DAYS,
) -> None:
    """Score ``day`` and store it: quality from the snapshots, then value from the stored quality."""
    if "quality" in steps:
        store.write_day(QUALITY, Q.quality_scores(profile, metadata, day, window_days), day)
    if "value" in steps:
        store.write_day(VALUE, V.asset_values(store.read_day(QUALITY, day)), day)


def assess_assets(
    store: SnapshotStore,
    tables: Mapping[str, DataFrame],
    lines: DataFrame,
    files: DataFrame,
    day: str,
    project: str = "default",
) -> DataFrame:
    """The complete daily run over live tables, each step stored by day.

    Profiles ``tables`` (one scan each) into the day's profile partition,
    builds the day's metadata snapshot from the catalog description
    ``lines`` and the storage listing ``files``, scores quality from the
    store's accumulated profile history, and fits values. Run once a day,
    the profile table grows the history that stability scores need.
    """
    spark = store.spark
    store.write_day(PROFILE, profile_in_batches(spark, dict(tables), project, day), day)
    store.write_day(METADATA, M.table_metadata(lines, files, day), day)
    run_assessment(store.read(PROFILE), store.read_day(METADATA, day), day, store)
    return store.read_day(VALUE, day)


def assess_namespace(spark: SparkSession, database: str, store: SnapshotStore, day: str) -> DataFrame:
    """The daily run over a live catalog namespace, wherever its tables are stored.

    Lists each table's files from its own location, describes the tables with
    these statistics, profiles them and runs :func:`assess_assets`; the
    namespace is the project.
    """
    tables = scan_tables(spark, database)
    files = namespace_files(spark, database, tables)
    lines = with_file_lines(describe_namespace(spark, database, tables), files)
    # reports look for hidden folders below the one named like the table
    name = F.substring_index("file_path", "/", -1)
    files = files.withColumn("file_path", F.concat_ws("/", F.lit(""), "table_name", "partition_spec", name))
    return assess_assets(store, tables, lines, files, day, project=database)


def assessed_day(store: SnapshotStore, day: str) -> DataFrame:
    """All that a day's run found out about each table, in one row."""
    key = ["project_name", "table_name", "statis_date"]
    parts = [store.read_day(spec, day) for spec in (METADATA, PROFILE, QUALITY, VALUE)]
    joined = parts[0].join(parts[1], key).join(parts[2], key).join(parts[3], key)
    return joined.select(
        *key[:2], "partitioned", "cols_cnt", "total_num_files", "total_file_size", "last_update_time",
        "row_cnt", "distinct_cnt", "null_cnt", "null_score", "uniq_score", "stab_score", "time_score",
        "bvi_score", "ivi_score", "cvi_score", "statis_date",
    )


def daily_assessment_job(
    spark: SparkSession, data_dir: str, run_date: str | None = None, store: SnapshotStore | None = None
) -> DataFrame:
    """The whole daily run for the capture day: metadata, quality and value snapshots.

    Profile rows come from the stored profile history. Returns the stored
    value snapshot of the day; running the same day again gives the same rows.
    """
    day = run_date or capture_day(spark, data_dir)
    store = store or default_store(spark)
    store.write_day(
        METADATA, M.table_metadata(catalog_lines(spark, data_dir), table_files(spark, data_dir), day), day
    )
    run_assessment(profile_history(spark, data_dir), store.read_day(METADATA, day), day, store)
    return store.read_day(VALUE, day)


def quality_snapshot_job(
    spark: SparkSession,
    data_dir: str,
    run_date: str | None = None,
    store: SnapshotStore | None = None,
    window_days: int | None = Q.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Quality snapshot of the run day (default: latest metadata day), stored and returned."""
    day = run_date or latest_metadata_day(spark, data_dir)
    store = store or default_store(spark)
    run_assessment(
        profile_history(spark, data_dir), metadata_history(spark, data_dir), day, store, ("quality",), window_days
    )
    return store.read_day(QUALITY, day)


def value_snapshot_job(
    spark: SparkSession, data_dir: str, run_date: str | None = None, store: SnapshotStore | None = None
) -> DataFrame:
    """Quality and value snapshots of the run day; returns the stored values."""
    day = run_date or latest_metadata_day(spark, data_dir)
    store = store or default_store(spark)
    run_assessment(profile_history(spark, data_dir), metadata_history(spark, data_dir), day, store)
    return store.read_day(VALUE, day)


def _quality_of_day(spark: SparkSession, data_dir: str, run_date: str | None) -> DataFrame:
    day = run_date or latest_metadata_day(spark, data_dir)
    return Q.quality_scores(profile_history(spark, data_dir), metadata_history(spark, data_dir), day)


def value_first_denominator_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Values in the historical mode where every criterion is divided by the null_score sum."""
    return V.asset_values(_quality_of_day(spark, data_dir, run_date), denominator="first")


def quality_all_history_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Quality where stability uses the whole stored history, later days included."""
    day = run_date or latest_metadata_day(spark, data_dir)
    return Q.quality_scores_all_history(profile_history(spark, data_dir), metadata_history(spark, data_dir), day)


def quality_backfill_job(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Quality of every stored day in one job; each day's partition is replaced."""
    store = store or default_store(spark)
    scores = Q.quality_backfill(profile_history(spark, data_dir), metadata_history(spark, data_dir))
    store.write_days(QUALITY, scores)
    return store.read(QUALITY)


def value_backfill_job(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Values of every stored day, weights fitted per project and day; each day replaced."""
    store = store or default_store(spark)
    scores = Q.quality_backfill(profile_history(spark, data_dir), metadata_history(spark, data_dir))
    store.write_days(QUALITY, scores)
    store.write_days(VALUE, V.asset_values(store.read(QUALITY)))
    return store.read(VALUE)


def project_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and day: scored tables and mean quality and value scores."""
    quality = Q.quality_backfill(profile_history(spark, data_dir), metadata_history(spark, data_dir))
    scored = V.asset_values(quality, keep=("null_score", "uniq_score", "stab_score", "time_score"))
    return V.project_quality_summary(scored)


def rerun_after_stop_job(
    spark: SparkSession, data_dir: str, run_date: str | None = None, store: SnapshotStore | None = None
) -> DataFrame:
    """Recovery drill: a day stopped after its quality write, then rerun in full.

    Scores the day before the run day fully, stops the run day after its
    quality step, then runs the run day again (default: the latest metadata
    day). The stored quality table then holds exactly one clean result for
    each of the two days.
    """
    day = run_date or latest_metadata_day(spark, data_dir)
    store = store or default_store(spark)
    profile, metadata = profile_history(spark, data_dir), metadata_history(spark, data_dir)
    run_assessment(profile, metadata, Q.days_before(day, 1), store)
    run_assessment(profile, metadata, day, store, steps=("quality",))
    run_assessment(profile, metadata, day, store)
    return store.read(QUALITY)


def create_snapshot_tables(store: SnapshotStore) -> list[str]:
    """Create the four dated snapshot tables, with column comments and day partitions, if absent."""
    return [store.ensure(spec) for spec in SNAPSHOT_TABLES]


def import_history(store: SnapshotStore, profile: DataFrame, metadata: DataFrame) -> None:
    """Load exported profile and metadata history into the store's snapshot tables.

    Rows with a malformed day key are left out; each table and day keeps one
    row (the greatest, as repeated snapshots do), and the metadata gets the
    rhythm code its name declares. Every imported day replaces only itself.
    """
    well_formed = parse_snapshot_date("statis_date").isNotNull()
    store.write_days(PROFILE, Q.latest_version(profile.where(well_formed).select(*PROFILE.column_names)))
    meta_cols = [c for c in METADATA.column_names if c != "freq"]
    meta = Q.latest_version(metadata.where(well_formed).select(*meta_cols))
    store.write_days(METADATA, meta.withColumn("freq", declared_frequency("table_name")))


def stored_days(store: SnapshotStore) -> DataFrame:
    """Rows and tables held by each day of each snapshot table."""
    frames = [
        store.read(spec)
        .groupBy("statis_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct("project_name", "table_name").cast("long").alias("tables"),
        )
        .select(F.lit(spec.name).alias("snapshot_table"), "statis_date", "rows", "tables")
        for spec in SNAPSHOT_TABLES
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def snapshot_setup_job(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Set up the four snapshot tables and seed them from the exported history.

    Returns what each stored day now holds, per snapshot table.
    """
    store = store or default_store(spark)
    create_snapshot_tables(store)
    import_history(store, profile_history(spark, data_dir), metadata_history(spark, data_dir))
    return stored_days(store)


def history_stats_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Row-count mean and population deviation per table over the 30 days up to the run day."""
    day = run_date or latest_metadata_day(spark, data_dir)
    return Q.history_stats(profile_history(spark, data_dir), day)


def stability_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Row-count stability per table over the 30 days up to the run day."""
    day = run_date or latest_metadata_day(spark, data_dir)
    return Q.stability_scores(profile_history(spark, data_dir), day)


def timeliness_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Update lag and timeliness score per table on the run day."""
    day = run_date or latest_metadata_day(spark, data_dir)
    return Q.timeliness_scores(metadata_history(spark, data_dir), day)


def stale_tables_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Tables updated later than their declared rhythm allows on the run day, with owner."""
    day = run_date or latest_metadata_day(spark, data_dir)
    return Q.stale_tables(metadata_history(spark, data_dir), day)


def completeness_uniqueness_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Missing-cell rate and distinct-row rate per table on the run day."""
    day = run_date or latest_metadata_day(spark, data_dir)
    return Q.completeness_uniqueness_scores(profile_history(spark, data_dir), metadata_history(spark, data_dir), day)


def unpaired_tables_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Tables with a profile but no metadata on the run day, or the reverse."""
    day = run_date or latest_metadata_day(spark, data_dir)
    return Q.unpaired_snapshot_tables(profile_history(spark, data_dir), metadata_history(spark, data_dir), day)


def rerun_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table days stored more than once in the profile history."""
    return Q.snapshot_rerun_conflicts(profile_history(spark, data_dir))


def day_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's row count against its previous stored day."""
    return Q.row_count_day_changes(profile_history(spark, data_dir))


def criterion_shares_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Each table's share of its project's criterion totals on the run day."""
    return V.criterion_shares(_quality_of_day(spark, data_dir, run_date))


def criterion_entropy_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Normalised entropy of each criterion per project on the run day."""
    return V.criterion_entropy(_quality_of_day(spark, data_dir, run_date))


def entropy_weights_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Entropy weight of each criterion per project on the run day."""
    return V.entropy_weights(_quality_of_day(spark, data_dir, run_date))


def top_value_assets_job(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """The ten most valuable tables of each project on the run day."""
    return V.top_value_assets(V.asset_values(_quality_of_day(spark, data_dir, run_date)))


def snapshot_days(profile: DataFrame, metadata: DataFrame, as_of: str) -> DataFrame:
    """Every distinct stored day key with the date it denotes and whether it lies after ``as_of``."""
    keys = profile.select("statis_date").unionByName(metadata.select("statis_date")).distinct()
    day = parse_snapshot_date("statis_date")
    return keys.select("statis_date", day.alias("day"), (day > F.to_date(F.lit(as_of))).alias("future"))


def snapshot_date_parse_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Stored day keys parsed; days after the capture day are flagged as future."""
    day = as_of or capture_day(spark, data_dir)
    return snapshot_days(profile_history(spark, data_dir), metadata_history(spark, data_dir), day)


def quality_regressions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drops between each table's consecutive scored days, over the whole history."""
    return Q.quality_regressions(Q.quality_backfill(profile_history(spark, data_dir), metadata_history(spark, data_dir)))


def owner_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quality scores per table owner and day, over the whole stored history."""
    return Q.owner_quality_summary(profile_history(spark, data_dir), metadata_history(spark, data_dir))


def row_count_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored days on which a table's row count breaks with its last 30 days."""
    return row_count_alerts(profile_history(spark, data_dir))
