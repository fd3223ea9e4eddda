"""Cutting Arrow batches of texts into groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once; a single longer text forms a group of its own.
GROUP_BYTES = 4 << 20


def text_groups(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose texts add up to at most ``limit`` bytes; nulls become empty texts."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        sizes = pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False).astype(np.int64)
        start = total = 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
