"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut into pieces no longer than a sequence, and the pieces are
packed by best-fit decreasing inside each partition. Lower bounds from dual
feasible functions certify a partition whose sequence count cannot be beaten.
Partitions with a gap keep their well-filled sequences; the pieces of the
others are exchanged between these partitions and packed again.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.llm.batches import text_groups
from assetlens.llm.tokens import piece_encoder
from assetlens.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces packed by one task; bounds its memory and time.
PIECES_PER_TASK = 250_000
#: Exchanges between partitions with a gap. Each leaves fewer pieces to the next.
EXCHANGES = 3
#: A sequence with at most this share of free tokens stays as it is in an exchange.
WELL_FILLED = 1 / 256


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document, closed by ``end_id`` and cut into pieces of ``capacity``.

    A null text counts as empty and gives one piece holding ``end_id`` alone.
    ``ids`` holds little-endian unsigned 32-bit ids; ``start`` counts the ids
    of the document before the piece.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for group in text_groups(batches):
            ids, counts = encoder.encode(group.column("text").to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            totals = counts + 1
            pieces = -(-totals // capacity)
            doc = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, totals[doc] - start)
            ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    group.column("doc_id").take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that any packing of ``lengths`` needs.

    The largest of three families of dual feasible functions, each evaluated on
    the histogram of lengths: total size; lengths near the capacity rounded up
    while those below the same margin count nothing; lengths rounded down to
    multiples of ``1 / k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    upto = np.concatenate(([0], np.cumsum(counts)))
    mass = np.concatenate(([0], np.cumsum(counts * sizes)))
    margin = np.arange(capacity // 2 + 1)
    large = upto[-1] - upto[capacity - margin + 1]
    middle = mass[capacity - margin + 1] - mass[margin]
    best = int((large + -(-middle // capacity)).max())
    for k in range(1, 33):
        scaled = (k + 1) * sizes
        # in units of 1 / (k * capacity), so that all sums stay whole numbers
        units = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int((counts * units).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences.

    Pieces go longest first to the sequence with the least free space that
    still holds them. Open sequences are stacked by free space; one bit for
    each non-empty stack finds the best fit without a search.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = opened = 0
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fits = filled >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            target = stacks[free].pop()
            if not stacks[free]:
                filled ^= 1 << free
        else:
            free, target = capacity, opened
            opened += 1
        sequence[i], offset[i] = target, capacity - free
        left = free - size
        if left:
            stacks[left].append(target)
            filled |= 1 << left
    return sequence, offset, opened


def _pack_partitions(pieces: DataFrame, capacity: int, first_id: int, last: bool) -> DataFrame:
    """Pack each partition; ``settled`` is false for pieces to be exchanged."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table.column("length").to_numpy().astype(np.int64)
        sequence, offset, opened = best_fit_decreasing(lengths, capacity)
        settled = np.ones(opened, bool)
        if not last:
            free = capacity - np.bincount(sequence, lengths, minlength=opened)
            if opened > fewest_sequences(lengths, capacity):
                settled = free <= capacity * WELL_FILLED
            else:
                # no fewer sequences hold this partition, but the rest of its emptiest one may serve others
                settled[np.argmax(free)] = free.max() <= capacity * WELL_FILLED
        ids = first_id + (TaskContext.get().partitionId() << 32) + sequence
        for name, values in (("sequence_id", ids), ("offset", offset), ("settled", settled[sequence])):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches(max_chunksize=50_000)

    schema = T.StructType([*pieces.schema.fields])
    for name, kind in (("sequence_id", T.LongType()), ("offset", T.LongType()), ("settled", T.BooleanType())):
        schema = schema.add(name, kind)
    return pieces.mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with the sequence and the offset that each is given.

    ``length`` must lie between 1 and ``capacity``. Offsets are gapless from 0
    in each sequence. Other columns ride along; ``sequence_id``, ``offset`` and
    ``settled`` may not be among them. An empty input gives an empty result.
    """
    packed, left = None, materialize(pieces)
    for exchange in range(EXCHANGES + 1):
        tasks = max(1, -(-left.count() // pieces_per_task))
        last = exchange == EXCHANGES or (tasks == 1 and exchange > 0)
        done = materialize(_pack_partitions(left.repartition(tasks), capacity, exchange << 60, last or tasks == 1))
        settled = done.filter("settled").drop("settled")
        packed = settled if packed is None else packed.unionByName(settled)
        if last or tasks == 1:
            break
        left = done.filter("not settled").drop("sequence_id", "offset", "settled")
        if left.isEmpty():
            break
    return packed


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every document with its checksum and its place in a sequence."""
    pieces = token_pieces(docs, tokenizer)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def sequence_packing_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens.

    ``tokenizer`` is a vocabulary file that every executor can read; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
