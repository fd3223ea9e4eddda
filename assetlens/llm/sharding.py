"""Spreading documents over shards of near-equal size, equal texts together.

Longest-processing-time scheduling: groups sorted by size go one by one to the
least-loaded shard, kept in a heap. Only groups above a share of the total are
scheduled one by one; the many small ones are first gathered into a fixed
number of bundles by their hash, so the schedule has a bounded length however
many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.session import materialize

SHARDS = 16
#: Bundles of small groups. A group larger than an even bundle is scheduled alone,
#: so the schedule has fewer than ``2 * BUNDLES`` entries.
BUNDLES = 8192
#: Rows numbered by one task; larger scheduled units are cut for numbering.
ROWS_PER_UNIT = 100_000


def least_loaded(sizes: dict, shards: int) -> dict:
    """The shard of each key: keys by falling size, each to the shard with the least load."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(heap)
        placed[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_groups(items: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``items`` (columns ``item``, ``group`` long, ``size`` long) with ``shard`` and ``slot``.

    Rows with the same ``group`` share a shard. Slots count the rows of a shard
    from 0 without gaps; equal rows take neighbouring slots in any order. A
    group larger than an even shard makes its shard the largest. ``item`` may
    hold anything, a struct included. An empty input gives an empty result.
    """
    spark = items.sparkSession
    items = materialize(items.select("item", "group", "size"))
    groups = materialize(items.groupBy("group").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")))
    total = groups.agg(F.sum("bytes")).first()[0]
    if total is None:
        return items.select("item", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # at most BUNDLES groups can be larger than an even bundle
    alone = groups.filter(F.col("bytes") * BUNDLES > total)
    units = (
        alone.select("group", F.lit(True).alias("alone"), "rows", "bytes")
        .unionByName(
            groups.filter(F.col("bytes") * BUNDLES <= total)
            .groupBy(F.pmod("group", F.lit(BUNDLES)).alias("group"))
            .agg(F.lit(False).alias("alone"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
        )
        .collect()
    )
    shard_of = least_loaded({(u["alone"], u["group"]): u["bytes"] for u in units}, shards)
    cuts = [(u["alone"], u["group"], shard_of[u["alone"], u["group"]], -(-u["rows"] // ROWS_PER_UNIT)) for u in units]
    plan = spark.createDataFrame(cuts, "alone boolean, unit long, shard int, cuts long")

    single = F.broadcast(plan.filter("alone").select(F.col("unit").alias("group"), "alone"))
    placed = (
        items.join(single, "group", "left")
        .withColumn("alone", F.coalesce("alone", F.lit(False)))
        .withColumn("unit", F.when(F.col("alone"), F.col("group")).otherwise(F.pmod("group", F.lit(BUNDLES))))
        .join(F.broadcast(plan), ["alone", "unit"])
        .withColumn("cut", F.pmod(F.xxhash64("item"), "cuts"))
    )
    # one short row per unit and cut, so the running totals stay small
    counts = placed.groupBy("shard", "alone", "unit", "cut").count().collect()
    first, at = [], dict.fromkeys(range(shards), 0)
    for c in sorted(counts):
        first.append((c["alone"], c["unit"], c["cut"], at[c["shard"]]))
        at[c["shard"]] += c["count"]
    offsets = spark.createDataFrame(first, "alone boolean, unit long, cut long, first long")
    by_unit = "row_number() over (partition by alone, unit, cut order by xxhash64(item))"
    return placed.join(F.broadcast(offsets), ["alone", "unit", "cut"]).select(
        "item", "shard", (F.expr(by_unit) - 1 + F.col("first")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Size, checksum, shard and slot of each document; equal texts share a shard.

    A document's size is the UTF-8 bytes of its text plus one. A null text has
    no bytes and goes with the empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    item = F.struct("doc_id", size.alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    items = docs.select(item.alias("item"), F.xxhash64(text).alias("group"), size.alias("size"))
    return shard_groups(items, shards).select("item.*", F.lit("bytes").alias("law"), "shard", "slot")


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    sharded = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))
