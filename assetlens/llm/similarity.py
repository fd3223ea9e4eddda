"""Exact groups of similar documents by the Jaccard similarity of word shingles.

Most documents resemble no other, so candidates come first. Two documents that
are similar enough share some of their shingles with the smallest hashes; among
those, at least one is rare enough to stand early in both when ordered by
frequency. Documents that share such a shingle form loose groups, which one
task, or a few for a large group, can compare exactly.

Phrases that many short documents share by chance can chain them into a loose
group that grows faster than the corpus. The members of large groups are
therefore ordered by all their shingles, which parts those that merely touch.

Within a task the documents hang in a signature tree: each node holds the
OR-combined bitmap of the shingles below it and their range of set sizes. Two
nodes are compared top down, and pairs whose largest possible overlap is too
small are left out with all that hangs below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.batches import text_groups
from assetlens.llm.hashing import NOT_BLANK, mix, run_hashes, texts_words
from assetlens.llm.membership import rows_among
from assetlens.llm.packed import ENTRIES_PER_TASK, SCHEMA, deal, repeated_keys
from assetlens.operators.components import connected_components
from assetlens.session import materialize

WORDS = 5
#: Similar: PERCENT_OF_UNION * union <= 100 * intersection.
PERCENT = 80
#: Bits of a signature and children of a tree node.
SIGNATURE_BITS = 4096
FANOUT = 8
#: Documents compared within one task; larger loose groups are cut into blocks.
BLOCK = 1500
#: Text compared within one task, where groups are small.
BYTES_PER_TASK = 8 << 20

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words.

    Words end at white space; only A to Z are lower-cased. A text of fewer
    words has its whole sequence as its only shingle, one without words none.
    """
    hashes, first = texts_words([t.translate(LOWER) for t in texts], NOT_BLANK)
    runs = run_hashes(hashes, WORDS)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a : b - WORDS + 1]))
        else:
            sets.append(run_hashes(hashes[a:b], b - a) if b > a else runs[:0])
    return sets


def set_id(shingles: np.ndarray) -> int:
    """One number for equal sets; different sets share it with a chance of 2 ** -64."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def extra_entries(n: np.ndarray | int) -> np.ndarray | int:
    """How many shared entries are asked of the prefixes of two similar sets, one at least."""
    return np.maximum(1, n * (100 - PERCENT) // 100)


def prefix_length(n: np.ndarray | int) -> np.ndarray | int:
    """So many smallest hashes that a similar set of equal size shares ``extra_entries`` of them."""
    return np.minimum(n, n * (100 - PERCENT) // 100 + extra_entries(n))


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in text_groups(batches):
        sets = shingle_sets(group.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [
                *[group.column(c) for c in group.schema.names if c != "text"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            ],
            names=[*[c for c in group.schema.names if c != "text"], "n_shingles", "node"],
        )


def _entries(parts: int, length: Callable[[int], int]):
    """The ``length`` smallest hashes of every set as entries of hash and node."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            prefixes = {set_id(s): s[: length(len(s))] for s in shingle_sets(group.column("text").to_pylist()) if len(s)}
            if prefixes:
                nodes = np.repeat(np.array(list(prefixes), np.int64), [len(p) for p in prefixes.values()])
                yield deal(np.concatenate(list(prefixes.values())), [nodes], parts)

    return run


class SignatureTree:
    """Sets under nodes with an OR-combined bitmap and a range of sizes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.parent = list(range(len(sets)))
        sizes = np.array([len(s) for s in sets])
        bitmaps = np.zeros((len(sets), SIGNATURE_BITS), bool)
        for i, s in enumerate(sets):
            bitmaps[i, (s % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
        spare = sizes - bitmaps.sum(1)
        order = np.lexsort((sizes, [int(s[0]) if len(s) else 0 for s in sets]))
        #: bitmap, smallest and largest size, most shingles without a bit of their own, children or set
        level = [(np.packbits(bitmaps[i]), sizes[i], sizes[i], spare[i], int(i)) for i in order]
        while len(level) > 1:
            level = [self._node(level[i : i + FANOUT]) for i in range(0, len(level), FANOUT)]
        self.root = level[0]
        self.whole: set[int] = set()

    @staticmethod
    def _node(children: list[tuple]) -> tuple:
        bitmaps, low, high, spare, _ = zip(*children)
        return np.bitwise_or.reduce(bitmaps), min(low), max(high), max(spare), children

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def group_of(self, node: tuple) -> int | None:
        """The component that holds every set below ``node``, if there is one."""
        below = node[4]
        if isinstance(below, int):
            return self.find(below)
        if id(node) in self.whole:
            return self.group_of(below[0])
        groups = {self.group_of(child) for child in below}
        if len(groups) == 1 and None not in groups:
            self.whole.add(id(node))  # components only grow
            return groups.pop()
        return None

    def too_different(self, a: tuple, b: tuple) -> bool:
        """No set below ``a`` can be similar to one below ``b``."""
        if 100 * a[2] < PERCENT * b[1] or 100 * b[2] < PERCENT * a[1]:
            return True
        common = int(np.bitwise_count(a[0] & b[0]).sum()) + min(a[3], b[3])
        return (100 + PERCENT) * min(common, a[2], b[2]) < PERCENT * (a[1] + b[1])

    def join(self, a: tuple, b: tuple) -> None:
        """Unite all similar sets below the two nodes; pairs already united need no comparison."""
        if a is not b and self.too_different(a, b):
            return
        group = self.group_of(a)
        if group is not None and group == self.group_of(b):
            return
        left, right = a[4], b[4]
        if a is b:
            for child in left:
                if not isinstance(child[4], int):
                    self.join(child, child)
            for i, child in enumerate(left):
                for other in left[i + 1 :]:
                    self.join(child, other)
        elif isinstance(left, int) and isinstance(right, int):
            x, y = self.sets[left], self.sets[right]
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= PERCENT * (len(x) + len(y) - both):
                self.parent[self.find(left)] = self.find(right)
        else:
            for child in [a] if isinstance(left, int) else left:
                for other in [b] if isinstance(right, int) else right:
                    self.join(child, other)

    def groups(self) -> list[int]:
        """For each set, one set of its component."""
        if not isinstance(self.root[4], int):
            self.join(self.root, self.root)
        return [self.find(i) for i in range(len(self.sets))]


def _compare(table: pa.Table) -> pa.Table:
    """Links between the sets of one task, each loose group in a tree of its own."""
    nodes = table.column("node").to_numpy()
    loose = table.column("loose").to_numpy()
    order = np.lexsort((nodes, loose))
    a, b = [], []
    for places in np.split(order, np.flatnonzero(np.diff(loose[order])) + 1):
        places = places[np.unique(nodes[places], return_index=True)[1]]
        sets = shingle_sets(table.column("text").take(pa.array(places)).to_pylist())
        a.append(nodes[places])
        b.append(nodes[places][SignatureTree(sets).groups()])
    return pa.table([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _loose_groups(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of sets that meet in one of their rarest entries, directly or through others.

    ``sets`` has the ``length`` of each node's entries and how many of them, the
    rarest first, are ``enough`` to meet every similar set. ``shared`` holds
    those that are not alone.
    """
    rarest = (
        shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("among", "hash"))).alias("entries"))
        .join(sets.select("node", "length", "enough"), "node")
        .withColumn("take", (F.col("enough") - (F.col("length") - F.size("entries"))).cast("int"))
        .filter("take > 0")
        .select("node", F.explode(F.slice("entries", F.lit(1), F.col("take"))).alias("entry"))
        .select("node", "entry.hash")
    )
    rarest = materialize(rarest)
    first = rarest.groupBy("hash").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return connected_components(materialize(rarest.join(first, "hash").select(F.col("node").alias("a"), "b").distinct()))


def _part_large_groups(loose: DataFrame, sets: DataFrame, texts_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``loose`` with each group of more than ``BLOCK`` sets parted by the rarest of all their shingles.

    Similar sets miss at most a fifth of each other's shingles, so they meet in
    one of the rarest fifth and one more. Sets that meet no other drop out.
    """
    large = loose.groupBy("root").count().filter(F.col("count") > BLOCK).select("root")
    members = materialize(loose.join(large, "root").join(sets, "node").select("node", "n", "copy"))
    total = members.agg(F.sum("n")).first()[0]
    if not total:
        return loose
    parts = max(1, -(-total // ENTRIES_PER_TASK))
    entries = texts_of(members).select("text").mapInArrow(_entries(parts, int), SCHEMA)
    enough = F.floor(F.col("n") * (100 - PERCENT) / 100) + 1
    finer = _loose_groups(
        repeated_keys(entries, parts, ["hash", "node"]), members.select("node", F.col("n").alias("length"), enough.alias("enough"))
    )
    return materialize(loose.join(members, "node", "left_anti").unionByName(finer))


def similar_groups(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` with ``n_shingles`` and ``root``, equal for documents that links connect.

    ``docs`` has ``text`` and ``keys``; other columns are not read. Documents
    without words have a null ``root``. Equal texts always share a root. Every
    link between different sets is found, but only enough of them are compared
    to connect the groups.
    """
    docs = docs.select(*keys, "text")
    kinds = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    measured = materialize(keyed.mapInArrow(_measure, f"{kinds}, text_hash long, n_shingles long, node long"))
    sets = materialize(
        measured.filter("node is not null").groupBy("node").agg(
            F.first("n_shingles").alias("n"), F.min(F.struct(*keys, "text_hash")).alias("copy")
        )
    )
    total = sets.agg(F.sum("n")).first()[0] or 0
    parts = max(1, -(-int(prefix_length(total)) // ENTRIES_PER_TASK))
    entries = docs.select("text").mapInArrow(_entries(parts, prefix_length), SCHEMA)
    shared = repeated_keys(entries, parts, ["hash", "node"])

    # of a prefix, this many rarest entries are enough to meet every similar set
    fewest = F.floor((F.col("n") * PERCENT + 99) / 100)
    tenth = lambda n: F.floor(n * (100 - PERCENT) / 100)
    extra = lambda n: F.greatest(F.lit(1), tenth(n))
    length = F.least(F.col("n"), tenth(F.col("n")) + extra(F.col("n")))
    prefixes = sets.select("node", length.alias("length"), (length - extra(fewest) + 1).alias("enough"))

    def texts_of(members: DataFrame) -> DataFrame:
        """``members`` with the text of their ``copy``; only texts that may be asked for are moved."""
        members = members.select(
            *[F.col(f"copy.{k}").alias(f"_{k}") for k in keys], F.col("copy.text_hash").alias("_hash"), *members.drop("copy").columns
        )
        # copies of a text differ in their keys, and one of them is enough
        wanted = members.select(F.xxhash64(*[f"_{k}" for k in keys], "_hash").alias("row_hash"))
        found = rows_among(keyed.withColumn("row_hash", F.xxhash64(*keys, "text_hash")), wanted, "row_hash").drop("row_hash")
        same = found["text_hash"] == members["_hash"]
        for k in keys:
            same = same & found[k].eqNullSafe(members[f"_{k}"])
        return found.join(members, same)

    loose = _part_large_groups(materialize(_loose_groups(shared, prefixes)), sets, texts_of)

    sizes = loose.groupBy("root").count().filter("count > 1").select("root", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    members = materialize(loose.join(sizes, "root").join(sets, "node").select("node", "n", "root", "blocks", "copy"))
    text_size = members.agg(F.sum("n")).first()[0] or 0
    tasks = max(1, -(-text_size * 8 // BYTES_PER_TASK))
    # a large group meets itself block by block: every pair of blocks is one task
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.withColumn("block", block).withColumn("other", other).select(
        "copy", "node", F.col("root").alias("loose"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks)))
        .otherwise(F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))).alias("task"),
    )
    texts = texts_of(dealt).select("task", "loose", "node", "text")
    links = texts.groupBy("task").applyInArrow(_compare, "a long, b long")
    groups = connected_components(materialize(links))
    return measured.join(groups, "node", "left").select(*keys, "text_hash", "n_shingles", F.coalesce("root", "node").alias("root"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document its number of shingles and the smallest ``doc_id`` that links lead to."""
    grouped = materialize(similar_groups(docs))
    first = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``; the columns stay as they are.

    Documents without words are kept. Of repeated rows one stays.
    """
    grouped = materialize(similar_groups(docs))
    best = grouped.groupBy(F.coalesce("root", F.xxhash64("doc_id", "text_hash")).alias("root"), F.isnull("root").alias("alone")).agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("kept")
    )
    best = best.select(F.col("kept.doc_id").alias("id"), F.col("kept.text_hash").alias("hash"))
    kept = docs.join(best, docs["doc_id"].eqNullSafe(best["id"]) & F.xxhash64(docs["text"]).eqNullSafe(best["hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents over the whole table."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
