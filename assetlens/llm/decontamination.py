"""Finding test items that leaked into a training corpus, edited copies included.

Runs of three words of each item serve as seeds. Where a document holds a seed
and enough of the item's words around it, the passage is aligned with the item
word by word (Smith-Waterman), and the score of the best alignment decides.
Words are compared without case and punctuation. What is found in one document
does not depend on the others; a copy without three words in a row is not found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.llm.batches import text_groups
from assetlens.llm.hashing import ALPHANUMERIC, run_hashes, texts_words

SEED_WORDS = 3
#: Alignment scores for an equal word, another word and a skipped word.
EQUAL, OTHER, SKIPPED = 2, -1, -1
#: Share of the score of an exact copy from which a passage counts as a leak.
LEAK = 0.6
#: Items searched in one pass over the corpus, by number and by bytes.
ITEMS_PER_PASS, BYTES_PER_PASS = 20_000, 32 << 20


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two word sequences, 1 for a passage that holds the whole item."""
    if not len(item) or not len(passage):
        return 0.0
    ramp = -SKIPPED * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        cell = np.maximum(row + SKIPPED, 0)
        np.maximum(cell[1:], row[:-1] + np.where(passage == word, EQUAL, OTHER), out=cell[1:])
        # skipping passage words costs the same for each, so a running maximum covers any number
        row = np.maximum.accumulate(cell + ramp) - ramp
        best = max(best, int(row.max()))
    return best / (EQUAL * len(item))


@dataclass
class Seeds:
    """The seeds of some items: ``found[first[i]:first[i + 1]]`` are the places of seed ``i``."""

    words: list[np.ndarray]
    sizes: np.ndarray
    values: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(texts: list[str]) -> Seeds:
        hashes, first = texts_words([t.lower() for t in texts], ALPHANUMERIC)
        words = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        runs = [run_hashes(w, SEED_WORDS) for w in words]
        every = np.concatenate([np.zeros(0, np.uint64), *runs])
        item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(r)) for r in runs]])
        order = np.argsort(every, kind="stable")
        values, starts = np.unique(every[order], return_index=True)
        return Seeds(words, np.diff(first), values, np.append(starts, len(every)), item[order], place[order])

    def hits(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, word index and seed of every seed in texts whose words are ``hashes``."""
        runs = run_hashes(hashes, SEED_WORDS)
        if not len(self.values) or not len(runs):
            return (np.zeros(0, np.int64),) * 3
        seed = np.minimum(np.searchsorted(self.values, runs), len(self.values) - 1)
        at = np.flatnonzero(self.values[seed] == runs)
        text = np.searchsorted(first, at, "right") - 1
        inside = at + SEED_WORDS <= first[text + 1]
        return text[inside], at[inside], seed[at[inside]]


def _passages(seeds: Seeds, words: np.ndarray, at: np.ndarray, seed: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Item and words of each passage of the text ``words`` that may score ``LEAK``.

    Each skipped word costs as much as half an equal word gains, which limits how
    far a copy can reach around its seed, and a copy needs a share ``LEAK`` of the
    item's words. So no passage left out here could reach the score.
    """
    times = seeds.first[seed + 1] - seeds.first[seed]
    k = np.repeat(seeds.first[seed + 1] - np.cumsum(times), times) + np.arange(times.sum())
    item, start = seeds.item[k], np.repeat(at, times) - seeds.place[k]
    order = np.lexsort((start, item))
    item, start = item[order], start[order]
    margin = np.ceil(seeds.sizes[item] * (1 - LEAK) * EQUAL / -SKIPPED).astype(np.int64)
    new = np.flatnonzero((np.diff(item) != 0) | (np.diff(start) > margin[1:])) + 1
    firsts, lasts = np.append(0, new), np.append(new, len(item)) - 1
    for i, low, high, m in zip(item[firsts].tolist(), start[firsts].tolist(), start[lasts].tolist(), margin[firsts].tolist()):
        copied = seeds.words[i]
        passage = words[max(0, low - m) : high + len(copied) + m]
        if np.isin(copied, passage).sum() >= LEAK * len(copied):
            yield i, passage


def find_leaks(docs: DataFrame, items: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each pair of a document and an item that it copies, with the best score.

    ``docs`` has ``text`` and ``keys``, ``items`` has ``item_id`` and ``text``;
    other columns are not read. Null texts hold nothing, and items of fewer than
    three words are never found. Repeated documents give repeated rows, repeated
    items none. Many items are searched in several passes, each over all
    documents.
    """
    items = items.select("item_id", "text").filter("text is not null").distinct()
    size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-size[0] // ITEMS_PER_PASS), -(-size[1] // BYTES_PER_PASS))
    schema = T.StructType([docs.schema[k] for k in keys] + [items.schema["item_id"]]).add("score", "double")
    docs = docs.select(*keys, "text")
    leaks = docs.sparkSession.createDataFrame([], schema)
    for turn in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        if rows:
            leaks = leaks.unionByName(_leaks_of(docs, [r["item_id"] for r in rows], [r["text"] for r in rows], keys, schema))
    return leaks


def _leaks_of(docs: DataFrame, ids: list, texts: list[str], keys: tuple[str, ...], schema: T.StructType) -> DataFrame:
    seeds = Seeds.of(texts)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = pa.array(ids)
        for group in text_groups(batches):
            hashes, first = texts_words([t.lower() for t in group.column("text").to_pylist()], ALPHANUMERIC)
            text, at, seed = seeds.hits(hashes, first)
            best: dict[tuple[int, int], float] = {}
            for places in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1):
                if not len(places):
                    continue
                t = int(text[places[0]])
                for item, passage in _passages(seeds, hashes[first[t] : first[t + 1]], at[places] - first[t], seed[places]):
                    score = alignment_score(seeds.words[item], passage)
                    if score >= LEAK:
                        best[t, item] = max(score, best.get((t, item), 0.0))
            rows = pa.array([t for t, _ in best], pa.int64())
            found = item_ids.take(pa.array([i for _, i in best], pa.int64()))
            columns = [group.column(k).take(rows) for k in keys]
            yield pa.RecordBatch.from_arrays([*columns, found, pa.array(list(best.values()), pa.float64())], names=schema.names)

    return docs.mapInArrow(search, schema)


def drop_leaking_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without those that copy an item; columns stay as they are."""
    marked = docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    leaks = find_leaks(marked, items, ("doc_id", "text_hash")).select(F.col("doc_id").alias("id"), "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(leaks["id"]) & (F.xxhash64(docs["text"]) == leaks["text_hash"])
    return docs.join(leaks, same, "left_anti")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that copy a benchmark item, with the item and the score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
