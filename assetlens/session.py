"""Where durable intermediate results live.

Jobs that must survive a lost executor or a stopped run write their
intermediate results to the shared folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting is required; a local
session without it gets a fresh private folder, which is only sound because
local mode has one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assetlens-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for one run's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared folder.

    Used where a plan must be evaluated exactly once (for example before
    numbering rows) so that a retried task sees the same rows as the first.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
