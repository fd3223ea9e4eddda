"""Quality scores kept current while profile and metadata snapshot rows stream in.

Both inputs are read as streams and unioned into one tagged stream. Each
micro-batch first lands its raw rows in two landing tables partitioned by day
and batch id, so a replayed batch replaces only its own rows and a window of
days is read by partition pruning. It then works out which
days the new rows can change: a metadata row changes its own day, and a
profile row changes its day and the ``window_days`` days after it (their
stability windows include it). Only those days are rescored from the landed
rows, and their partitions of the quality table are replaced, so late rows
for earlier days revise exactly the days they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assetlens.functions.dates import day_number, parse_snapshot_date
from assetlens.operators import quality as Q
from assetlens.sources.snapshots import METADATA, PROFILE, QUALITY, SnapshotStore, TableSpec

PROFILE_SCHEMA = (
    "project_name string, table_name string, row_cnt bigint, distinct_cnt bigint, null_cnt bigint, statis_date string"
)
METADATA_SCHEMA = (
    "project_name string, table_name string, owner string, partitioned string, cols_cnt int, "
    "total_num_files bigint, total_file_size bigint, last_access_time bigint, last_update_time bigint, "
    "statis_date string"
)


def _columns(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def tagged_union(profile: DataFrame, metadata: DataFrame) -> DataFrame:
    """One stream of both inputs, each row tagged with its ``kind``."""
    p = profile.select(*_columns(PROFILE_SCHEMA)).withColumn("kind", F.lit("profile"))
    m = metadata.select(*_columns(METADATA_SCHEMA)).withColumn("kind", F.lit("metadata"))
    return p.unionByName(m, allowMissingColumns=True)


_BATCH = (("batch_id", "BIGINT", "micro-batch that delivered the row"),)
# Landed rows, partitioned by day and then by delivering micro-batch: a
# replayed batch replaces only its own partitions, and rescoring a window of
# days reads only those days' partitions.
LANDED_PROFILE = TableSpec(
    "landed_profile", PROFILE.columns[:-1] + _BATCH + PROFILE.columns[-1:], "statis_date", "batch_id"
)
LANDED_METADATA = TableSpec(
    "landed_metadata",
    tuple(c for c in METADATA.columns if c[0] not in ("freq", "statis_date")) + _BATCH + METADATA.columns[-1:],
    "statis_date",
    "batch_id",
)


def _land(store: SnapshotStore, spec: TableSpec, rows: DataFrame, batch_id: int) -> None:
    """Store one batch's rows of well-formed days under ``(day, batch_id)`` partitions."""
    kept = rows.where(parse_snapshot_date("statis_date").isNotNull()).withColumn("batch_id", F.lit(batch_id))
    # One short key per day present in the batch.
    days = sorted(r[0] for r in kept.select("statis_date").distinct().collect())
    if days:
        store.write_days(spec, kept, written=[(d, batch_id) for d in days])


def affected_days(batch: DataFrame, window_days: int) -> DataFrame:
    """Days whose scores the batch's rows can change."""
    day = day_number("statis_date")
    spans = F.when(F.col("kind") == "profile", F.sequence(day, day + F.lit(window_days))).otherwise(F.array(day))
    return (
        batch.where(parse_snapshot_date("statis_date").isNotNull())
        .select(F.explode(spans).alias("_n"))
        .distinct()
        .select(F.date_format(F.date_from_unix_date("_n"), "yyyy-MM-dd").alias("statis_date"))
    )


def start_quality_stream(
    profile: DataFrame,
    metadata: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    window_days: int = Q.DEFAULT_WINDOW_DAYS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring; the quality table of ``store`` holds every scored day."""

    def land_and_rescore(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            _land(store, LANDED_PROFILE, batch.where(F.col("kind") == "profile").select(*_columns(PROFILE_SCHEMA)), batch_id)
            _land(store, LANDED_METADATA, batch.where(F.col("kind") == "metadata").select(*_columns(METADATA_SCHEMA)), batch_id)
            # At most window_days + 1 keys per day in the batch.
            days = [r[0] for r in affected_days(batch, window_days).collect()]
        finally:
            batch.unpersist()
        if not days:
            return
        touched = spark.createDataFrame([(d,) for d in days], "statis_date string")
        lo = Q.days_before(min(days), window_days)
        hi = max(days)
        in_range = (F.col("statis_date") >= F.lit(lo)) & (F.col("statis_date") <= F.lit(hi))
        history = store.read(LANDED_PROFILE).where(in_range).select(*_columns(PROFILE_SCHEMA))
        meta = (
            store.read(LANDED_METADATA)
            .where(in_range)
            .select(*_columns(METADATA_SCHEMA))
            .join(F.broadcast(touched), "statis_date", "left_semi")
        )
        scores = Q.quality_backfill(history, meta, window_days)
        # Days whose metadata disappeared cannot exist (landing only adds rows),
        # so replacing the touched days that have scores is complete.
        if scores.take(1):
            store.write_days(QUALITY, scores)

    writer = (
        tagged_union(profile, metadata)
        .writeStream.foreachBatch(land_and_rescore)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def scored_days(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """The quality table as the stream has left it."""
    return store.read(QUALITY)
