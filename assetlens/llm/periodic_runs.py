"""Stretches of text in which the same few words repeat over and over.

A run is a stretch of words that repeats with some period at least four times.
Words that equal those a fixed lag before them lie on a diagonal; a diagonal
that lasts for three periods is a run. Following every earlier occurrence of
every word would cost the square of a text's length, so diagonals are kept
sparse. For lags between g / 2 and g only one earlier occurrence can belong to
a run: the nearest place where the g words from here on stood before. Each word
thus extends one diagonal, or ends it and starts another, and a diagonal that
ends long enough gives a run. Lags double from one pass to the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.batches import text_groups
from assetlens.llm.hashing import NOT_BLANK, mix, run_hashes, word_hashes

#: A run has at least so many words, and repeats its period so often.
SHORTEST = 6
TIMES = 4
#: Words that must recur together before a place is looked at more closely.
PROBE = 4


def _lags(keys: np.ndarray) -> np.ndarray:
    """How far back each key occurred last, 0 where it is new."""
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    lags = np.zeros(len(keys), np.int64)
    lags[order[1:][again]] = (order[1:] - order[:-1])[again]
    return lags


def _stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of the runs of true values, and the places after their ends."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _regions(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Borders of the few places that can hold a run, each within one text.

    In a run of period q, at least 3 q - 3 neighbouring places in a row, and at
    least two, repeat their next four words from at most q words before.
    """
    keys = run_hashes(mix(words + text.astype(np.uint64)), PROBE)
    lags = _lags(keys)
    marked = lags > 0
    while True:
        low, high = _stretches(marked)
        longest = (high - low + PROBE - 1) // (TIMES - 1)
        fits = np.repeat(np.where(high - low > 1, longest, 0), high - low) >= lags[marked]
        if fits.all():
            break
        marked[np.flatnonzero(marked)[~fits]] = False
    first = np.searchsorted(text, text[low])
    low, high = np.maximum(low - longest, first), high + PROBE - 1
    if not len(low):
        return low, high
    # regions of one text that overlap become one
    reach = np.maximum.accumulate(high)
    new = np.concatenate(([True], (low[1:] >= reach[:-1])))
    return low[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(low) - 1)]


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, ordered by these.

    ``words`` holds the hashes of the words of many texts, one text after the
    other, and ``text`` the number of each word's text, ascending.
    """
    found = [np.zeros((3, 0), np.int64)]
    low, high = _regions(words, text)
    sizes = high - low
    if len(low):
        region = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        # the region's number keeps runs from crossing into the next one
        keys = mix(words[at] + mix(region.astype(np.uint64)))
        g = 1
        while len(keys):
            lags = _lags(keys)
            lags[(2 * lags <= g) | (lags > g)] = 0
            first = np.flatnonzero(np.diff(lags, prepend=0))
            last = np.append(first[1:], len(lags)) - 1
            period = lags[first]
            length = last - first + g + period
            is_run = (period > 0) & (length >= np.maximum(SHORTEST, TIMES * period))
            found.append(np.stack([at[first[is_run] - period[is_run]], length[is_run], period[is_run]]))
            if TIMES * g >= sizes.max():
                break
            keys = mix(mix(keys[:-g]) + keys[g:])
            g *= 2
    start, length, period = np.concatenate(found, 1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _repeated(n: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which of ``n`` words some run contains after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) > 0


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in text_groups(batches):
        parts = [t.encode("utf-8", "surrogatepass") for t in group.column("text").to_pylist()]
        data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8).copy()
        borders = np.cumsum([0] + [len(p) + 1 for p in parts])
        starts, words = word_hashes(data, NOT_BLANK)
        ends = _stretches(NOT_BLANK[data])[1]
        first = np.searchsorted(starts, borders)
        text = np.repeat(np.arange(len(parts)), np.diff(first))
        start, length, period = find_runs(words, text)

        # every kept word takes the blank after it along, but for the last of its text
        kept = np.flatnonzero(~_repeated(len(words), start, length, period))
        data[ends[kept]] = 32
        stays = np.zeros(len(data) + 1, np.int8)
        np.add.at(stays, starts[kept], 1)
        np.add.at(stays, ends[kept] + 1, -1)
        stays = np.cumsum(stays[:-1], dtype=np.int8).view(bool)
        stays[ends[kept[np.flatnonzero(np.diff(text[kept], append=-1))]]] = False
        offsets = np.concatenate(([0], np.cumsum(stays)))[borders].astype(np.int32)
        texts = pa.StringArray.from_buffers(len(parts), pa.py_buffer(offsets), pa.py_buffer(data[stays]))

        owner = text[start]
        runs = pa.StructArray.from_arrays(
            [pa.array(start - first[owner]), pa.array(length), pa.array(period)], names=["start", "length", "period"]
        )
        of_text = pa.array(np.searchsorted(owner, np.arange(len(parts) + 1)).astype(np.int32))
        others = [c for c in group.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*[group.column(c) for c in others], pa.array(np.diff(first)), pa.ListArray.from_arrays(of_text, runs), texts],
            names=[*others, "n_words", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs, by start and period, and its text with each run cut to one period.

    Words end at white space. A run is a stretch of at least six words that
    repeats its smallest period four times or more and that no neighbouring
    word extends; runs may overlap. ``start`` counts words from 0. In
    ``collapsed`` the words that are left are joined by single spaces.

    Null and empty texts have no words, no runs and an empty ``collapsed``.
    Repeated rows are answered one by one, and columns other than ``doc_id``
    and ``text`` are not read. An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _find,
        f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def summarize_runs(found: DataFrame) -> DataFrame:
    """The longest run of each document and checksums of its runs and its collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period. Documents without a run have nulls there; checksums are never null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
