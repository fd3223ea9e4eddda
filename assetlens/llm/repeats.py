"""Removing long byte strings that occur more than once in a corpus.

Positions are ranked by the string that starts there, at growing lengths, and
those that are alone drop out. The first ranking, at 100 bytes, takes only one
position in about 150: the one with the smallest hash in each window of the
full length, which equal windows share. Around positions that occur again,
whole stretches are ranked next; where those differ, every start is ranked at
the full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.batches import text_groups
from assetlens.llm.hashing import mix, part_hashes
from assetlens.llm.membership import rows_among
from assetlens.llm.packed import ENTRIES_PER_TASK, SCHEMA, deal, repeated_keys
from assetlens.session import materialize

LENGTH = 400
#: Length of the first ranking.
FIRST = 100
#: Starts ranked at once; bounds memory for texts of any length.
SEGMENT = 1 << 19
RANKED = ["text_hash", "rank", "whole", "low", "high", "n"]
#: Low bits of a stretch's name give way to the offset of a start within it.
OFFSET_BITS = 9
#: Low bits of a rank that hold its place, so that ties go to the first.
PLACE_BITS = np.uint64(20)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima within blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts of full-length strings that share their chosen position.

    Returns the rank of the chosen position, the rank of the whole stretch of
    text, and the first and last start of each run.
    """
    found = []
    for at in range(0, len(data) - LENGTH + 1, SEGMENT):
        part = data[at : at + SEGMENT + LENGTH - 1]
        starts = np.arange(len(part) - FIRST + 1)
        ranks = part_hashes(part, starts, starts + FIRST)
        placed = (ranks >> PLACE_BITS << PLACE_BITS) | starts.astype(np.uint64)
        chosen = sliding_minimum(placed, LENGTH - FIRST + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
        chosen = chosen.astype(np.int64)
        low = np.flatnonzero(np.diff(chosen, prepend=-1))
        high = np.append(low[1:], len(chosen)) - 1
        position = chosen[low]
        whole = part_hashes(part, low, high + LENGTH)
        whole = mix(whole + (position - low).astype(np.uint64)) >> np.uint64(OFFSET_BITS) << np.uint64(OFFSET_BITS)
        found.append((ranks[position].view(np.int64), whole.view(np.int64), low + at, high + at))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _bytes_of(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.frombuffer(text.as_buffer(), np.uint8)


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in text_groups(batches):
        # copies of a text give equal rows, so each is ranked once and counted
        hashes, first, copies = np.unique(group.column("text_hash").to_numpy(), return_index=True, return_counts=True)
        found = [stretches(data) for data in _bytes_of(group.column("text").take(pa.array(first)))]
        sizes = [len(f[0]) for f in found]
        columns = [np.repeat(hashes, sizes), *[np.concatenate(c) for c in zip(*found)], np.repeat(copies, sizes)]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=RANKED)


def repeated_stretches(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches whose rank is not alone, and the different stretches of each rank that has several.

    The first result has one row per place, with ``mixed`` for ranks of several
    stretches; the second has one place of each such stretch, with ``times``,
    how often it occurs. Counts are combined before each shuffle, and the joins
    need no two rows of a rank together, so a very common passage can be split.
    """
    ranks = ranked.groupBy("rank").agg(F.sum("n").alias("total"), (F.min("whole") != F.max("whole")).alias("mixed"))
    ranks = materialize(ranks.filter("total > 1").select("rank", "mixed"))
    places = materialize(ranked.join(ranks, "rank").select("text_hash", "whole", "low", "high", "n", "mixed"))
    kinds = places.filter("mixed").groupBy("whole").agg(
        F.sum("n").alias("times"), F.min(F.struct("text_hash", "low", "high")).alias("place")
    )
    return places, materialize(kinds.select("whole", "times", "place.*"))


def _starts(parts: int):
    """Every start of the given stretches, ranked at the full length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches, limit=1 << 20):
            ranks, names = [], []
            # the join has put copies of a text side by side
            group = group.take(pa.array(np.unique(group.column("text_hash").to_numpy(), return_index=True)[1]))
            for data, runs in zip(_bytes_of(group.column("text")), group.column("runs").to_pylist()):
                for run in runs:
                    part = data[run["low"] : run["high"] + LENGTH]
                    starts = np.arange(run["high"] - run["low"] + 1)
                    ranks.append(part_hashes(part, starts, starts + LENGTH))
                    names.append(run["whole"] | starts)
            yield deal(np.concatenate(ranks), [np.concatenate(names)], parts)

    return run


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in text_groups(batches):
        kept, removed, spans = [], [], []
        for data, runs in zip(_bytes_of(group.column("text")), group.column("runs").to_pylist()):
            change = np.zeros(len(data) + 1, np.int32)
            for run in runs or ():
                starts = np.arange(run["low"], run["high"] + 1) if run["offsets"] is None else np.array(run["offsets"]) + run["low"]
                edges = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
                np.add.at(change, starts[edges], 1)
                np.add.at(change, starts[np.append(edges[1:], len(starts)) - 1] + LENGTH, -1)
            covered = np.cumsum(change[:-1]) > 0
            kept.append(data[~covered].tobytes())
            removed.append(int(covered.sum()))
            spans.append(int((np.diff(covered.view(np.int8), prepend=0) == 1).sum()))
        names = [c for c in group.schema.names if c not in ("text", "runs", "text_hash")]
        yield pa.RecordBatch.from_arrays(
            [*[group.column(c) for c in names], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            names=[*names, "kept", "n_removed", "n_spans"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the bytes that are left of each text as ``kept``, and what was removed.

    A byte goes if it lies in a 400-byte string that also starts anywhere else,
    in the same text or another. Strings are judged on the input. Shorter texts
    and null ones, which count as empty, stay whole; of repeated texts nothing
    is left when they are long enough.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    ranked = docs.filter(F.octet_length("text") >= LENGTH).select("text", "text_hash").mapInArrow(
        _stretches, ", ".join(f"{name} long" for name in RANKED)
    )
    places, unclear = repeated_stretches(materialize(ranked))
    total = unclear.agg(F.sum(F.col("high") - F.col("low") + 1)).first()[0] or 0
    parts = max(1, -(-total // ENTRIES_PER_TASK))
    runs = unclear.groupBy("text_hash").agg(F.collect_list(F.struct("whole", "low", "high")).alias("runs"))
    # a copy that is ranked again gives equal entries, which count once
    starts = rows_among(docs, runs, "text_hash").join(runs, "text_hash").select("text", "text_hash", "runs").mapInArrow(
        _starts(parts), SCHEMA
    )
    again = repeated_keys(starts, parts, ["rank", "name"])
    offset = (1 << OFFSET_BITS) - 1
    partly = again.groupBy(F.col("name").bitwiseAND(~offset).alias("whole")).agg(
        F.sort_array(F.collect_set(F.col("name").bitwiseAND(offset).cast("int"))).alias("offsets")
    )
    whole = F.lit(None).cast("array<int>").alias("offsets")
    known = unclear.filter("times > 1").select("whole", whole).unionByName(
        partly.join(unclear.filter("times = 1").select("whole"), "whole")
    )
    stretch = ["text_hash", "low", "high", "offsets"]
    removed = places.filter("not mixed").select("text_hash", "low", "high", whole).unionByName(
        places.filter("mixed").join(known, "whole").select(stretch)
    )
    # copies of a text have brought equal rows
    removed = removed.dropDuplicates(["text_hash", "low", "high"])
    removed = materialize(removed.groupBy("text_hash").agg(F.collect_list(F.struct(stretch[1:])).alias("runs")))
    none = F.lit(None).cast(removed.schema["runs"].dataType)
    columns = ["doc_id", "text", "runs"]
    marked = rows_among(docs, removed, "text_hash").join(removed, "text_hash", "left").select(columns).unionByName(
        rows_among(docs, removed, "text_hash", False).withColumn("runs", none).select(columns)
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(_remove, f"doc_id {kind}, kept binary, n_removed long, n_spans long")


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its bytes, what was removed of them, a checksum of the rest and the text that is left.

    Where a removed string began or ended within a character, the text has a
    replacement sign; the checksum is that of the bytes.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
