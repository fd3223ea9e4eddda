"""Finding keys that occur more than once among very many numbers.

Tasks pack their numbers into a few binary rows, dealt by key. Spark brings the
rows of a part together, and a task sorts one part after the other. This moves
and sorts hundreds of millions of entries at the cost of their bytes rather
than of as many rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assetlens.llm.hashing import mix

#: Entries that one task receives; it holds those of one part at a time.
ENTRIES_PER_TASK = 1_000_000
#: Parts that one task works through.
CUTS = 4
SCHEMA = "part int, entries binary"


def deal(key: np.ndarray, values: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """A few binary rows with the entries ``(key, *values)``, cut finer than ``parts`` so that parts come out even."""
    part = (mix(key.view(np.uint64)) % np.uint64(parts * CUTS)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    entries = np.stack([key.view(np.int64), *values], 1).astype(np.int64)[order]
    found, starts = np.unique(part[order], return_index=True)
    chunks = [c.tobytes() for c in np.split(entries, starts[1:])] if len(found) else []
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(chunks, pa.binary())], names=["part", "entries"])


def repeated_keys(dealt: DataFrame, parts: int, names: list[str]) -> DataFrame:
    """Distinct entries whose key occurs in at least two of them, with their number in ``among``."""
    width = len(names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part, e) for b in batches for part, e in zip(b.column("part").to_pylist(), b.column("entries")))
        for _, chunks in itertools.groupby(rows, key=lambda row: row[0]):
            # copies let go of the batches that the rows came in
            data = b"".join(entries.as_buffer() for _, entries in chunks)
            entries = np.frombuffer(data, np.int64).reshape(-1, width)
            entries = entries[np.lexsort(entries.T[::-1])]
            entries = entries[np.concatenate(([True], (entries[1:] != entries[:-1]).any(1)))]
            starts = np.flatnonzero(np.concatenate(([True], entries[1:, 0] != entries[:-1, 0])))
            among = np.diff(np.append(starts, len(entries)))
            among = np.repeat(among, among)
            kept = among > 1
            columns = [*entries[kept].T, among[kept]]
            table = pa.table([pa.array(np.ascontiguousarray(c)) for c in columns], names=[*names, "among"])
            yield from table.to_batches(max_chunksize=100_000)

    schema = ", ".join(f"{name} long" for name in [*names, "among"])
    return dealt.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(run, schema)
