"""Per-table storage totals kept current while listing rows stream in.

A streaming aggregation keeps each table's running file count, bytes and
newest data-file time in Spark's checkpointed state store, so a restart
resumes from the last committed batch without losing or re-adding rows. Each
micro-batch emits only the tables it changed (update mode); the sink merges
them into the previous version of the output and stores the result under the
batch id, which makes a replayed batch harmless. Versions this run wrote
are pruned to the newest two as it goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assetlens.operators.storage import classify_files
from assetlens.streaming.sinks import latest_before, read_latest, remove_version, version_path, write_version

# Versions kept while the stream runs: the newest and the one before it, from
# which a replayed batch is merged again.
KEEP_VERSIONS = 2

KEY = ["project_name", "table_name"]
STATS_SCHEMA = (
    "project_name string, table_name string, total_num_files bigint, total_file_size bigint, "
    "last_update_time bigint"
)


def running_storage_totals(files: DataFrame) -> DataFrame:
    """The streaming aggregate: data files, bytes and newest data-file second per table."""
    data = F.col("is_data")
    return (
        classify_files(files)
        .groupBy(*KEY)
        .agg(
            F.count(F.when(data, F.lit(1))).cast("long").alias("total_num_files"),
            F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("long").alias("total_file_size"),
            F.unix_seconds(F.max(F.when(data, F.col("modified_at")))).alias("last_update_time"),
        )
    )


def start_storage_stats(files: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``output`` receives one merged version per micro-batch."""
    spark = files.sparkSession
    written: list[int] = []

    def upsert(changed: DataFrame, batch_id: int) -> None:
        previous = latest_before(spark, output, batch_id)
        updates = changed.select(*[c.split()[0] for c in STATS_SCHEMA.split(", ")])
        if previous is None:
            merged = updates
        else:
            old = spark.read.schema(STATS_SCHEMA).parquet(version_path(output, previous))
            merged = old.join(updates.select(*KEY), KEY, "left_anti").unionByName(updates)
        write_version(merged, output, batch_id)
        written.append(batch_id)
        # Older versions written by this run are no longer needed.
        while len(written) > KEEP_VERSIONS:
            remove_version(spark, output, written.pop(0))

    writer = (
        running_storage_totals(files)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_storage_stats(spark: SparkSession, output: str) -> DataFrame:
    """The latest merged totals written by the stream."""
    return read_latest(spark, output, STATS_SCHEMA)
