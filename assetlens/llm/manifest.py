"""A Merkle manifest of a data set, and the proof of each row against its root.

Every row becomes a leaf. The leaves of a group, in order of their keys, form a
binary tree; the roots of all groups, in order of the groups, form one more.
Built levels are stored as node rows that know their parents, so that a
recursive query can climb to the root and append the siblings on the way. Each
row's hash is then folded with the siblings of its climb.

A stored row covers eight levels at once: it names the node's ancestor there and
holds the siblings up to it. The 256 leaves below such an ancestor share all
that lies above, so they share one climb, and a billion rows need four steps.
Near the root all climbs meet in a few nodes; a node is therefore stored once
for every 256 climbs, and each climb takes the lane that its hash tells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.session import materialize

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that one stored row covers.
SPAN = 8
#: Name of the tree above all groups; the tree of a group is named '' or begins with '='.
TOP = "top"
#: The row limit of recursive queries guards against endless ones; a climb ends at the root.
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_CLIMB = """
WITH RECURSIVE climb(start, node, lane, subroot, siblings) AS (
  SELECT up, up, 0L, CAST(NULL AS STRING), slice(siblings, 1, 0) FROM {starts}
  UNION ALL
  SELECT c.start, n.up, pmod(xxhash64(c.start), n.up_lanes),
    coalesce(c.subroot, if(startswith(n.node, 'top/'), n.hash, NULL)), concat(c.siblings, n.siblings)
  FROM climb c JOIN {nodes} n ON c.node = n.node AND c.lane = n.lane
)
SELECT start, subroot, siblings FROM climb WHERE node IS NULL
"""
_FOLD = """
aggregate(concat(leaf_siblings, siblings), found, (h, s) -> sha2(CASE
  WHEN s.hash IS NULL THEN h
  WHEN s.left THEN concat(lower(hex(s.hash)), h)
  ELSE concat(h, lower(hex(s.hash))) END, 256))
"""
_PROOF = "transform(filter(concat(leaf_siblings, siblings), s -> s.hash IS NOT NULL), s -> s.hash)"


@dataclass(frozen=True)
class Manifest:
    """The stored trees of a data set.

    ``leaves`` has a row for every row of the data, found by its ``key`` and
    ``copy``, which tells rows with the same key apart; ``nodes`` holds the node
    rows above. ``root`` is the hash over everything, None for an empty table.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def leaf_hash(columns: Sequence[str] = COLUMNS) -> Column:
    """The SHA-256 of a row: each column as its UTF-8 length, a colon and its value, or '-' if null."""
    texts = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _hashed(docs: DataFrame, key: str, columns: Sequence[str], *others: Column) -> DataFrame:
    """The rows' keys and hashes; rows with the same key are numbered in order of their hashes."""
    hashed = docs.select(F.col(key).alias("key"), *others, leaf_hash(columns).alias("found"))
    return hashed.selectExpr("*", "row_number() over (partition by key order by found) as copy")


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``place``, their place in their ``tree``, and ``levels``, the height of that tree.

    Rows are dealt by ranges of tree and order, so a large tree spreads over
    many tasks; places follow from the number of rows in the ranges before.
    """
    ranged = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = ranged.withColumn("part", F.spark_partition_id()).withColumn("place", place)
    counts = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    counts = counts.selectExpr(
        "tree", "part", "length(ltrim('0', bin(sum(n) over (partition by tree) - 1))) as levels",
        "coalesce(sum(n) over (partition by tree order by part rows between unbounded preceding and 1 preceding), 0) - first as shift",
    )
    return placed.join(counts, ["tree", "part"]).withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift")


def climb_block(row: list[str], levels: int) -> tuple[list[list[tuple]], str]:
    """The siblings of each hash over some levels, with their side, and the hash above them all."""
    paths: list[list[tuple]] = [[] for _ in row]
    for level in range(levels):
        for i, path in enumerate(paths):
            other = i >> level ^ 1
            path.append((bytes.fromhex(row[other]) if other < len(row) else None, other < i >> level))
        row = [hashlib.sha256("".join(row[k : k + 2]).encode()).hexdigest() for k in range(0, len(row), 2)]
    return paths, row[0]


def _climb_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.list_(pa.struct([("hash", pa.binary()), ("left", pa.bool_())])))
    for batch in batches:
        found = [climb_block(*b) for b in zip(batch.column("hashes").to_pylist(), batch.column("span").to_pylist())]
        columns = [*batch.columns, pa.array([paths for paths, _ in found], kind), pa.array([top for _, top in found], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "paths", "top"])


def _linked(level: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of every level of the ranked trees, from the leaves up, and the root of each tree.

    ``level`` has ``tree``, ``place``, ``levels``, ``hash`` and a struct ``row``,
    which the node rows keep.
    """
    stored, roots, base = [], [], 0
    while True:
        blocks = level.groupBy("tree", F.shiftright("place", SPAN).alias("block"), "levels").agg(
            F.sort_array(F.collect_list(F.struct("place", "hash", "row"))).alias("nodes"), F.sum("row.climbs").alias("climbs")
        )
        ends = F.col("levels") <= base + SPAN
        above = F.when(~ends, F.concat_ws("/", F.lit(base + SPAN), "block", "tree"))
        blocks = blocks.select(
            "tree", "block", "levels", "nodes", F.greatest("climbs", F.lit(1)).alias("climbs"), ends.alias("ends"),
            above.when(F.col("tree") != TOP, F.concat(F.lit(f"{TOP}/"), "tree")).alias("up"),
            F.col("nodes.hash").alias("hashes"), F.least(F.lit(SPAN), F.col("levels") - base).alias("span"),
        )
        paths = T.ArrayType(T.ArrayType(T.StructType().add("hash", "binary").add("left", "boolean")))
        schema = T.StructType([*blocks.schema.fields]).add("paths", paths).add("top", "string")
        linked = materialize(blocks.mapInArrow(_climb_blocks, schema).drop("hashes", "span"))
        up_lanes = F.ceil(F.col("climbs") / (1 << SPAN)).alias("up_lanes")
        rows = linked.select("up", up_lanes, F.inline(F.arrays_zip("nodes", "paths")))
        stored.append(rows.select("nodes.row.*", "nodes.hash", "up", "up_lanes", F.col("paths").alias("siblings")))
        tops = linked.select("tree", F.col("block").alias("place"), "levels", F.col("top").alias("hash"), F.struct(F.col("up").alias("node"), "climbs").alias("row"), "ends")
        roots.append(tops.filter("ends").select("tree", "hash", "row"))
        level, base = tops.filter("not ends"), base + SPAN
        if level.isEmpty():
            return stored, _union(roots)


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def build_manifest(
    docs: DataFrame, key: str = "doc_id", group: str = "lang", columns: Sequence[str] = COLUMNS
) -> Manifest:
    """Hash every row of ``docs`` and store the trees above the hashes.

    Within a group rows ascend by ``key``, null first, and rows with the same
    key by their hashes. Groups ascend bytewise, null first. Two neighbours of
    a level have the hash of both, as hexadecimal text, for a parent; one that
    is left over is hashed alone. A group of one row has its leaf for a root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    ranked = _ranked(_hashed(docs, key, columns, tree), ["key", "copy"])
    climbs = F.lit(0).cast("long").alias("climbs")
    (leaves, *inner), subroots = _linked(
        ranked.select("tree", "place", "levels", F.col("found").alias("hash"), F.struct("key", "copy", climbs).alias("row"))
    )
    above, roots = _linked(_ranked(subroots.withColumn("tree", F.lit(TOP)), ["row.node"]))
    nodes = _union(inner + above)
    lanes = F.sequence(F.lit(0).cast("long"), F.floor((F.col("climbs") - 1) / (1 << SPAN)))
    root = roots.select("hash").first()
    return Manifest(leaves.drop("climbs", "up_lanes"), nodes.withColumn("lane", F.explode(lanes)), root and root[0])


def prove_rows(
    docs: DataFrame, manifest: Manifest, key: str = "doc_id", columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Climb from every row of ``docs``, as it is found now, to the root of ``manifest``.

    Returns ``key`` with the stored ``leaf`` and ``subroot``, the ``proof`` (the
    hashes of the siblings on the way up), the ``folded_root`` that the row
    leads to and whether it is the stored root. A changed row leads elsewhere.
    A row whose key the manifest lacks has nulls and is not verified.
    """
    spark = docs.sparkSession
    before = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        starts = manifest.leaves.groupBy("up").agg(F.first("siblings").alias("siblings"))
        climbed = materialize(spark.sql(_CLIMB, starts=starts, nodes=manifest.nodes))
    finally:
        spark.conf.unset(_ROW_LIMIT) if before is None else spark.conf.set(_ROW_LIMIT, before)
    found = _hashed(docs, key, columns).alias("d")
    leaves = manifest.leaves.withColumnRenamed("siblings", "leaf_siblings").alias("m")
    joined = found.join(leaves, F.expr("d.key <=> m.key and d.copy = m.copy"), "left").join(
        climbed, F.col("up") == F.col("start"), "left"
    )
    folded = F.when(F.col("hash").isNotNull(), F.expr(_FOLD))
    return joined.select(
        F.col("d.key").alias(key), F.col("hash").alias("leaf"), "subroot", F.expr(_PROOF).alias("proof"), folded.alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.lit(manifest.root), F.lit(False)))
