"""Near-duplicate documents by MinHash signatures, confirmed on their full shingle sets.

A signature has 64 coordinates; in each, two sets agree with a chance equal to
their Jaccard similarity. Documents are posted under every pair of coordinate
and value. Two documents that agree in ``MATCHES`` coordinates or more must meet
under one of the few pairs that are rarest in either (their prefix), so only
prefixes are merged and the long lists of common pairs are skipped; the
agreement of those that meet is then counted on the signatures.

Sets at the required similarity of 0.85 agree in fewer than 34 of 64
coordinates with a chance of 3 in ten billion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.batches import text_groups
from assetlens.llm.similarity import set_id, shingle_sets
from assetlens.operators.components import connected_components
from assetlens.session import materialize

#: Linked: PERCENT * union <= 100 * intersection.
PERCENT = 85
COORDINATES = 64
#: Coordinates in which a pair has to agree before its full sets are compared.
MATCHES = 34
#: Rarest postings of a document among which every possible partner is met.
PREFIX = COORDINATES - MATCHES + 1
#: Text compared by one task, and words of a loose group that one task takes.
BYTES_PER_TASK = 16 << 20
BLOCK_WORDS = 1 << 20

FACTORS = np.random.default_rng(12).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` numbers for each set; none of the sets may be empty."""
    if not sets:
        return np.zeros((0, COORDINATES), np.int32)
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    found = np.empty((len(sets), COORDINATES), np.int32)
    for c, factor in enumerate(FACTORS):
        found[:, c] = (np.minimum.reduceat(values * factor, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return found


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in text_groups(batches):
        sets = shingle_sets(group.column("text").to_pylist())
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        signed = signatures([sets[i] for i in full])
        offsets = np.concatenate(([0], np.cumsum(sizes > 0))) * COORDINATES
        others = [c for c in group.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [
                *[group.column(c) for c in others],
                pa.array(sizes, pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.ListArray.from_arrays(offsets.astype(np.int32), signed.ravel()),
            ],
            names=[*others, "n_shingles", "node", "signature"],
        )


def rare_postings(sets: DataFrame) -> DataFrame:
    """``node`` and ``posting`` for each set's rarest postings, as far as others share them.

    Postings are counted first, combined within tasks, and only the counts of
    shared ones meet the postings again.
    """
    value = F.col("value").cast("long") + (1 << 31)
    postings = sets.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(value).alias("posting")
    )
    shared = postings.groupBy("posting").agg(F.count("*").alias("among")).filter("among > 1")
    ranked = postings.join(shared, "posting").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("among", "posting"))).alias("postings")
    )
    # postings that nobody shares are the rarest and take their places in the prefix
    left = F.size("postings") - (COORDINATES - PREFIX)
    return ranked.filter(left > 0).select("node", F.explode(F.slice("postings", F.lit(1), left)).alias("p")).select("node", "p.posting")


class Merger:
    """Links among the documents of one task, by their postings and then their full sets."""

    def __init__(self, sets: list[np.ndarray], group: np.ndarray):
        self.sets, self.group = sets, group.copy()
        self.signed = signatures(sets)
        self.order, self.first = [], []
        places = np.empty((len(sets), COORDINATES), np.int64)
        lengths = np.empty((len(sets), COORDINATES), np.int64)
        for c in range(COORDINATES):
            _, value, count = np.unique(self.signed[:, c], return_inverse=True, return_counts=True)
            self.order.append(np.argsort(value, kind="stable"))
            self.first.append(np.concatenate(([0], np.cumsum(count))))
            places[:, c], lengths[:, c] = value, count[value]
        self.places = places
        # the coordinate breaks ties alike for all, so that partners meet
        self.prefix = np.lexsort((places, np.broadcast_to(np.arange(COORDINATES), places.shape), lengths))[:, :PREFIX]

    def partners(self, i: int) -> np.ndarray:
        """Documents before ``i`` of another group that agree with it in enough coordinates, best first."""
        lists = []
        for c in self.prefix[i].tolist():
            value, first = self.places[i, c], self.first[c]
            lists.append(self.order[c][first[value] : first[value + 1]])
        met = np.flatnonzero(np.bincount(np.concatenate(lists), minlength=i)[:i])
        met = met[self.group[met] != self.group[i]]
        agreed = (self.signed[met] == self.signed[i]).sum(1)
        order = np.argsort(-agreed, kind="stable")
        return met[order[: int((agreed >= MATCHES).sum())]]

    def link(self) -> np.ndarray:
        """The group of each document once all links are found; those of a group need no comparison."""
        for i in range(1, len(self.sets)):
            met = self.partners(i)
            while len(met):
                other, met = met[0], met[1:]
                if similar(self.sets[i], self.sets[other]):
                    self.group[self.group == self.group[i]] = self.group[other]
                    met = met[self.group[met] != self.group[i]]
        return self.group


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the required share of their union."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def _compare(table: pa.Table) -> pa.Table:
    """Links between the documents of one task, each loose group by itself."""
    nodes, loose = table.column("node").to_numpy(), table.column("loose").to_numpy()
    order = np.lexsort((nodes, loose))
    a, b = [], []
    for places in np.split(order, np.flatnonzero(np.diff(loose[order])) + 1):
        places = places[np.unique(nodes[places], return_index=True)[1]]
        close = table.column("close").take(pa.array(places)).to_numpy()
        # those close to the centre of their group are linked already
        group = np.where(close, -1, np.arange(len(places)))
        sets = shingle_sets(table.column("text").take(pa.array(places)).to_pylist())
        group = Merger(sets, group).link()
        _, first, inverse = np.unique(group, return_index=True, return_inverse=True)
        a.append(nodes[places])
        b.append(nodes[places][first[inverse]])
    return pa.table([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each document is similar to the centre of its loose group."""
    centre, centre_set = None, np.zeros(0, np.uint64)
    for group in text_groups(batches):
        close = []
        texts = shingle_sets(group.column("text").to_pylist())
        for shingles, node, text in zip(texts, group.column("centre").to_pylist(), group.column("centre_text")):
            if node != centre:
                centre, centre_set = node, shingle_sets([text.as_py()])[0]
            close.append(similar(shingles, centre_set))
        yield pa.RecordBatch.from_arrays([group.column("node"), group.column("centre"), pa.array(close)], names=["node", "centre", "close"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents that links of similarity 0.85 or more connect.

    Returns per document ``doc_id``, ``n_shingles`` (distinct runs of five
    words; a shorter text is one run), ``component_id``, the smallest id of its
    group, and ``kept``, which is true for that document alone. Words end at
    white space; only A to Z are lower-cased.

    Null, empty and blank texts have no shingles and no links. Equal texts share
    a group. Repeated rows are all returned. Only ``doc_id`` and ``text`` are
    read. An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    measured = materialize(
        docs.mapInArrow(_sign, f"doc_id {kind}, n_shingles long, node long, signature array<int>")
    )
    # of equal sets, one document stands for all
    sets = materialize(
        measured.filter("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("s")).select("node", "s.*")
    )
    postings = materialize(rare_postings(sets))
    first = postings.groupBy("posting").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    loose = connected_components(postings.join(first, "posting").select(F.col("node").alias("a"), "b").distinct())
    links = _links(docs, postings, loose, sets.select("node", "doc_id", "n_shingles"))
    groups = connected_components(links)
    grouped = measured.drop("signature").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = materialize(grouped.select("doc_id", "n_shingles", "root"))
    smallest = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    smallest = smallest.filter("n > 1").drop("n")  # the others are their own group
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _links(docs: DataFrame, postings: DataFrame, loose: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect the similar documents of each loose group.

    Small groups fill tasks together. In a group too large for one task, most
    documents are versions of one text. Its centre, which shares most postings
    with others, is compared with all; only documents that are not close to it
    then meet the whole group, block by block.
    """
    loose = loose.join(sets, "node")
    sizes = loose.groupBy("root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("words")).filter("n > 1")
    sizes = sizes.select("root", "words", F.ceil(F.col("words") / BLOCK_WORDS).alias("blocks"))
    members = materialize(loose.join(sizes, "root").select("node", "doc_id", "root", "blocks", "n_shingles"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(1, -(-total * 8 // BYTES_PER_TASK))

    large = members.filter("blocks > 1")
    among = postings.groupBy("posting").agg(F.count("*").alias("among"))
    shared = postings.join(large.select("node", "root"), "node").join(among, "posting").groupBy("root", "node").agg(F.sum("among").alias("shared"))
    centres = shared.groupBy("root").agg(F.max_by("node", F.struct("shared", "node")).alias("centre"))
    centres = materialize(centres.join(sets.select(F.col("node").alias("centre"), F.col("doc_id").alias("id")), "centre"))
    texts = docs.join(centres, docs["doc_id"].eqNullSafe(centres["id"])).select("root", "centre", F.col("text").alias("centre_text"))
    texts = texts.dropDuplicates(["root"])
    compared = _with_text(docs, large.select("node", "doc_id", "root")).join(texts, "root").mapInArrow(
        _close, "node long, centre long, close boolean"
    )
    compared = materialize(compared.dropDuplicates(["node"]))

    members = members.join(compared, "node", "left").withColumn("close", F.coalesce("close", F.lit(False)))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    small = members.filter("blocks = 1").withColumn("task", F.pmod(F.xxhash64("root"), F.lit(tasks)))
    far = members.filter("blocks > 1 and not close").select("root", block.alias("far")).distinct()
    spread = members.filter("blocks > 1").withColumn("block", block).join(far, "root")
    # a block of strays meets every block; what is close to the centre meets no other of its kind
    spread = spread.withColumn("task", F.xxhash64("root", "far", "block"))
    strays = members.filter("blocks > 1 and not close").withColumn("far", block).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    ).withColumn("task", F.xxhash64("root", "far", "block"))
    columns = ["node", "doc_id", F.col("root").alias("loose"), "close", "task"]
    dealt = small.select(columns).unionByName(spread.select(columns)).unionByName(strays.select(columns))
    found = _with_text(docs, dealt).groupBy("task").applyInArrow(_compare, "a long, b long")
    central = compared.filter("close").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    return materialize(found.unionByName(central))


def _with_text(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the text of their ``doc_id``."""
    ids = docs.withColumnRenamed("doc_id", "_id")
    return ids.join(rows, ids["_id"].eqNullSafe(rows["doc_id"])).drop("_id", "doc_id")


def near_duplicate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates over the whole table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
