"""Streams restarted on the same checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from assetlens.operators.identity import MASTER_COLUMNS
from assetlens.plans import streams
from assetlens.plans.inputs import default_store, person_master
from assetlens.session import scratch_path
from assetlens.streaming import identity_stream, quality_stream, storage_stream
from compare import rows_key


def keyed(df):
    return rows_key([tuple(r) for r in df.collect()])


def test_storage_stream_restart(spark, sf0001):
    output, checkpoint = scratch_path(spark, "out"), scratch_path(spark, "cp")
    files = streams.stream_table(spark, sf0001, "table_files", streams.FILES_SCHEMA)
    storage_stream.start_storage_stats(files, output, checkpoint).awaitTermination()
    first = keyed(storage_stream.current_storage_stats(spark, output))
    files = streams.stream_table(spark, sf0001, "table_files", streams.FILES_SCHEMA)
    storage_stream.start_storage_stats(files, output, checkpoint).awaitTermination()
    assert keyed(storage_stream.current_storage_stats(spark, output)) == first


def test_quality_stream_restart(spark, sf0001):
    store, checkpoint = default_store(spark), scratch_path(spark, "cp")
    for _ in range(2):
        profile = streams.stream_table(spark, sf0001, "profile_history", quality_stream.PROFILE_SCHEMA)
        metadata = streams.stream_table(spark, sf0001, "metadata_history", quality_stream.METADATA_SCHEMA)
        quality_stream.start_quality_stream(profile, metadata, store, checkpoint).awaitTermination()
    again = keyed(quality_stream.scored_days(spark, store))
    assert again == keyed(streams.quality_scores_stream_job(spark, sf0001))


def test_identity_stream_restart(spark, sf0001):
    store, checkpoint = default_store(spark), scratch_path(spark, "cp")
    master = person_master(spark, sf0001)
    for _ in range(2):
        staging = streams.stream_table(spark, sf0001, "person_staging", streams.STAGING_SCHEMA)
        identity_stream.start_identity_upserts(staging, store, master, checkpoint).awaitTermination()
    again = keyed(identity_stream.current_master(spark, store))
    assert again == keyed(streams.identity_upsert_stream_job(spark, sf0001))


def test_identity_stream_stops_at_an_older_day(spark, tmp_path):
    store, checkpoint, folder = default_store(spark), scratch_path(spark, "cp"), str(tmp_path / "staging")
    master = spark.createDataFrame([], ", ".join(f"{c} string" for c in MASTER_COLUMNS))

    def deliver(day, name):
        row = ("k", None, None, name, None, None, None, None, day, "s")
        spark.createDataFrame([row], streams.STAGING_SCHEMA).write.mode("append").parquet(folder)
        staging = spark.readStream.schema(streams.STAGING_SCHEMA).parquet(folder)
        identity_stream.start_identity_upserts(staging, store, master, checkpoint).awaitTermination()

    deliver("2026-01-02", "b")
    deliver("2026-01-03", "newer")
    with pytest.raises(StreamingQueryException, match="2026-01-01 arrived after 2026-01-03"):
        deliver("2026-01-01", "older")
    assert [(r["xm"], r["oneid"]) for r in identity_stream.current_master(spark, store).collect()] == [("newer", "1")]


def test_quality_stream_with_late_rows(spark, sf0001, tmp_path):
    import time

    from assetlens.plans import assessment
    from assetlens.plans.inputs import metadata_history, profile_history

    # Deliver the history in several files, the older days last, so late rows
    # must revise days that were already scored.
    profile, metadata = profile_history(spark, sf0001), metadata_history(spark, sf0001)
    pdir, mdir = tmp_path / "profile", tmp_path / "metadata"
    for i, cond in enumerate(["statis_date >= '2026-12-15'", "statis_date < '2026-12-15'"]):
        metadata.where(cond).coalesce(1).write.mode("append").parquet(str(mdir))
        time.sleep(1.1)
        profile.where(cond).coalesce(1).write.mode("append").parquet(str(pdir))
        time.sleep(1.1)
    store, checkpoint = default_store(spark), scratch_path(spark, "cp")
    pstream = spark.readStream.schema(quality_stream.PROFILE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(pdir))
    mstream = spark.readStream.schema(quality_stream.METADATA_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(mdir))
    query = quality_stream.start_quality_stream(pstream, mstream, store, checkpoint)
    query.awaitTermination()
    assert len(query.recentProgress) >= 2
    assert keyed(quality_stream.scored_days(spark, store)) == keyed(assessment.quality_backfill_job(spark, sf0001))


def test_storage_stream_many_batches(spark, sf0001, tmp_path):
    import time

    from assetlens.plans import catalog
    from assetlens.streaming.sinks import batch_versions

    # Deliver the listing in four files, one per micro-batch.
    files = spark.read.parquet(f"{sf0001}/table_files.parquet")
    folder = tmp_path / "listing"
    for i in range(4):
        files.where(f"pmod(hash(file_path), 4) = {i}").coalesce(1).write.mode("append").parquet(str(folder))
        time.sleep(1.1)
    output, checkpoint = scratch_path(spark, "out"), scratch_path(spark, "cp")
    stream = spark.readStream.schema(streams.FILES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(folder))
    storage_stream.start_storage_stats(stream, output, checkpoint).awaitTermination()
    assert len(batch_versions(spark, output)) == storage_stream.KEEP_VERSIONS
    assert keyed(storage_stream.current_storage_stats(spark, output)) == keyed(
        catalog.table_storage_stats_job(spark, sf0001)
    )
