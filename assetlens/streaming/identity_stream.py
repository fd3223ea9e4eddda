"""Person master kept current from staging rows arriving as a stream.

Each micro-batch is split by load day and its days are applied oldest
first, each as a partial refresh (known people take non-NULL incoming
values and keep their ids, new keys get the next ids, NULL-key rows after
them). What each day changes is stored in a log as the step ``<batch id>_<load
day>`` before the next; a batch replayed after a restart skips the steps already
stored, so rows are never applied twice, and the stream's checkpoint makes sure
no batch is skipped. After each batch the master table is replaced by the master
of the newest step.

Newer values must not be overwritten by older ones, so a batch with a load day
before the newest day of earlier batches stops the stream with an error and
leaves the master as it was. Apply all days anew from the initial master then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assetlens.operators.master_log import MasterLog, applied_days, last_applied
from assetlens.plans.identity import MASTER, load_days
from assetlens.sources.snapshots import SnapshotStore

#: Folder of the store with the log of applied steps.
STREAM_LOG = "person_master_stream_log"


def step_name(batch_id: int, day: str) -> str:
    """Step names sort by batch, then by load day."""
    return f"{batch_id:012d}_{day}"


def check_in_order(store: SnapshotStore, batch_id: int, days: list[str]) -> None:
    """Raise an error if a day of this batch is older than a day that an earlier batch applied."""
    steps = [r[0] for r in applied_days(store.spark, store.path(STREAM_LOG)).select("load_date").collect()]
    earlier = [s.split("_", 1)[1] for s in steps if s < step_name(batch_id, "")]
    late = [day for day in days if day < max(earlier, default="")]
    if late:
        raise ValueError(f"load days {', '.join(late)} arrived after {max(earlier)} had been applied")


def start_identity_upserts(
    staging: DataFrame,
    store: SnapshotStore,
    initial_master: DataFrame,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start upserting staged rows into the store's master table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        days = load_days(batch)
        check_in_order(store, batch_id, days)
        if days:
            log = MasterLog(store.spark, store.path(STREAM_LOG), initial_master)
            log.apply(batch.withColumn("load_date", F.concat(F.lit(step_name(batch_id, "")), "load_date")))
            store.replace(MASTER, log.master())

    writer = staging.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_master(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """The master as the newest stored step left it."""
    if last_applied(spark, store.path(STREAM_LOG)) is None:
        return store.read(MASTER)
    return MasterLog(spark, store.path(STREAM_LOG)).master()
