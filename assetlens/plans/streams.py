"""Streaming jobs over a data-set folder, each run until the input is used up.

The tables are read as file streams with their declared schemas and the
streams run with an available-now trigger, so one call processes every row
present and stops; scheduled again, the same checkpoint resumes where the
last run ended. Checkpoints and outputs live under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetlens.plans.inputs import default_store, person_master
from assetlens.session import scratch_path
from assetlens.sources.datasets import table_path
from assetlens.streaming import identity_stream, quality_stream, storage_stream

FILES_SCHEMA = (
    "file_path string, project_name string, table_name string, partition_spec string, size_bytes bigint, "
    "modified_at timestamp"
)
STAGING_SCHEMA = (
    "jmsfzh string, sjhm string, cysjhm string, xm string, cyxm string, hzhm string, jkkh string, "
    "jkdabh string, load_date string, src_system string"
)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """A file stream over one table of the folder, with the table's declared schema.

    A table stored as a single file is matched by a one-entry glob, since a
    file stream source watches folders and patterns rather than single files.
    """
    path = table_path(data_dir, name)
    return spark.readStream.schema(schema).parquet(path[:-1] + "[" + path[-1] + "]")


def storage_stats_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the storage-totals stream over the listing and return the final totals."""
    output, checkpoint = scratch_path(spark, "storage-stats"), scratch_path(spark, "storage-stats-checkpoint")
    files = stream_table(spark, data_dir, "table_files", FILES_SCHEMA)
    storage_stream.start_storage_stats(files, output, checkpoint).awaitTermination()
    return storage_stream.current_storage_stats(spark, output)


def quality_scores_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality stream over both snapshot tables and return every scored day."""
    store = default_store(spark)
    checkpoint = scratch_path(spark, "quality-checkpoint")
    profile = stream_table(spark, data_dir, "profile_history", quality_stream.PROFILE_SCHEMA)
    metadata = stream_table(spark, data_dir, "metadata_history", quality_stream.METADATA_SCHEMA)
    quality_stream.start_quality_stream(profile, metadata, store, checkpoint).awaitTermination()
    return quality_stream.scored_days(spark, store)


def identity_upsert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the identity upsert stream over the staging extract and return the final master."""
    store = default_store(spark)
    checkpoint = scratch_path(spark, "identity-checkpoint")
    staging = stream_table(spark, data_dir, "person_staging", STAGING_SCHEMA)
    identity_stream.start_identity_upserts(staging, store, person_master(spark, data_dir), checkpoint).awaitTermination()
    return identity_stream.current_master(spark, store)
