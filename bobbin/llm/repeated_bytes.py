"""Removal of long byte strings that earlier text already has, by suffix order.

The texts of a group of shards are sorted column by column: each round puts one more symbol before the
suffix of every text, finds the longer suffix's place from the Burrows-Wheeler transform of the suffixes
so far, and inserts it with its common prefixes.  Suffixes that share a whole window then lie side by
side.  Every round reads and writes the transform in sequence; a group is kept small enough for that to
happen in a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.llm.arrow_text import _BYTE_VALUES, gram_hashes, mix, slices
from bobbin.llm.repeats import Repeats, Shard, kept_symbols, repeated_spans, spans_hash
from bobbin.sources.tables import read_table

WINDOW = 100
ANCHOR = 32
# By how many places the anchor may differ in windows that are compared by what they share.
ALIKE = 8
# No byte of UTF-8 text has this value.
_END = 255


def _longer_places(transform: np.ndarray) -> np.ndarray:
    """For each row, how many rows hold a smaller symbol, or the same one further up."""
    places = np.empty(len(transform), dtype=np.int64)
    places[np.argsort(transform, kind="stable")] = np.arange(len(transform))
    return places


def suffix_order(text: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and how many symbols each shares with the one before.

    ``text`` holds the texts one after another and ``ends`` where each ends; shared symbols count up to
    ``window``.
    """
    n = len(ends)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    begins = np.concatenate([[0], ends[:-1]])
    end_of = np.append(np.repeat(ends, ends - begins), len(text))
    padded = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(window, text.dtype)]), window)
    starts, shared = ends.copy(), np.zeros(n, dtype=np.uint8)
    transform = np.full(n, _END, dtype=np.uint8)
    going, rows = np.arange(n), np.arange(n)
    stops = np.ones(n, dtype=bool)  # rows of empty suffixes, which share nothing
    column = 0
    while True:
        column += 1
        longer = ends[going] - begins[going] >= column
        going, rows = going[longer], rows[longer]
        if not len(going):
            return starts[~stops], shared[~stops]
        at = ends[going] - column
        transform[rows] = text[at]
        rows = n + _longer_places(transform)[rows]
        old = np.ones(len(starts) + len(rows), dtype=bool)
        old[rows] = False
        grown = []
        for values, new in ((starts, at), (shared, 0), (transform, _END), (stops, False)):
            into = np.empty(len(old), dtype=values.dtype)
            into[old] = values
            into[rows] = new
            grown.append(into)
        starts, shared, transform, stops = grown
        changed = np.flatnonzero(~old[n + 1:] | ~old[n:-1]) + n + 1
        a, b = starts[changed - 1], starts[changed]
        unlike = padded[a] != padded[b]
        same = unlike.argmax(axis=1)
        same[~unlike[np.arange(len(same)), same]] = window
        shared[changed] = np.minimum(same, np.minimum(end_of[a] - a, end_of[b] - b))


def may_share(text: np.ndarray, ends: np.ndarray, anchors: np.ndarray, window: int) -> np.ndarray:
    """Which texts may have a window in common with another text of the same anchor.

    Equal windows have the anchor at the same place in them.  Windows that have it within ``ALIKE`` places of each other
    share all but a few bytes, so texts that have none of these shorter strings in common have no window in common.
    Texts in which the anchor is not found, as it is not a run of ``ANCHOR`` bytes, may always share one.
    """
    n, values = len(ends), _BYTE_VALUES[text]
    begins = np.concatenate([[0], ends[:-1]])
    owner = np.repeat(np.arange(n), ends - begins)
    grams = gram_hashes(values, ANCHOR)
    hits = np.flatnonzero(grams == anchors[owner[:len(grams)]])
    number, at = np.unique(owner[hits], return_index=True)
    place = hits[at]
    may = np.ones(n, dtype=bool)
    may[number] = False
    found = []
    for before in range(0, window - ANCHOR + 1, ALIKE):
        there = np.flatnonzero(np.maximum(place - before - ALIKE + 1, begins[number]) <= np.minimum(
            place - before, ends[number] - window))
        found.append((number[there], place[there] - before, np.full(len(there), before)))
    number, start, before = (np.concatenate(x) for x in zip(*found))
    keys = mix(spans_hash(values, start, start + window - ALIKE + 1) + anchors[number] + before.astype(np.uint64))
    _, key, count = np.unique(keys, return_inverse=True, return_counts=True)
    may[number[count[key] > 1]] = True
    return may


def first_places(shards: list[Shard], window: int) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Sort the texts of all shards together and take the earliest of each run of equal windows.

    Texts that cannot share a window are left out of the sort: each of their windows occurs first where it is.
    """
    texts = [t for s in shards for t in s.texts]
    sizes = np.array([len(t) for t in texts])
    text, ends = np.concatenate(texts), np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    docs = np.array([d for s in shards for d in s.docs])[owner]
    at = np.array([p for s in shards for p in s.starts])[owner] + np.arange(len(text)) - (ends - sizes)[owner]
    anchors = np.repeat(np.array([s.anchor for s in shards], dtype=np.int64).view(np.uint64), [len(s.texts) for s in shards])
    sorted_texts = may_share(text, ends, anchors, window)
    places = np.flatnonzero(sorted_texts[owner])
    starts, shared = suffix_order(text[places], np.cumsum(sizes[sorted_texts]), window)
    starts = places[starts]
    whole = ends[owner[starts]] - starts >= window
    group = np.cumsum((shared < window)[whole])
    starts = starts[whole]
    order = np.lexsort((at[starts], docs[starts], group))
    leads = np.ones(len(order), dtype=bool)
    leads[1:] = group[order][1:] != group[order][:-1]
    first = np.arange(len(text))
    first[starts[order]] = starts[order][np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    number = 0
    for shard in shards:
        found = []
        for _ in shard.texts:
            own = first[ends[number] - sizes[number]:ends[number] - window + 1]
            found.append((docs[own], at[own]))
            number += 1
        yield found


REPEATED_BYTES = Repeats(WINDOW, ANCHOR, np.uint8, slices, lambda data: _BYTE_VALUES[data], first_places)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part, rows = batch.slice(at, 256), []
            for text, spans in zip(part.column(1), part.column(2).to_pylist()):
                data = text.as_py().encode() if text.is_valid else b""
                n, runs = len(data), 0
                if spans:
                    kept = kept_symbols(n, spans)
                    runs = int(np.count_nonzero(np.diff(kept.astype(np.int8), prepend=1) == -1))
                    data = np.frombuffer(data, dtype=np.uint8)[kept].tobytes()
                rows.append((data, n, n - len(data), runs, hashlib.sha256(data).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                names=["doc_id", "kept_bytes", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, kept_bytes, n_bytes, n_removed, n_spans and kept_sha256 for every row of ``docs`` (doc_id, text).

    A byte goes where a string of 100 bytes around it also starts earlier, in a document with a smaller id or
    before in the same one; strings never cross documents and are judged on the input.  What is left need not be
    valid UTF-8, so it is binary.  Null text is empty.  Rows with one id count as one document that starts anew.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(docs, REPEATED_BYTES, within=True)
    return docs.join(spans.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, kept_bytes binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def bytes_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps once byte strings of earlier text are removed."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).drop("kept_bytes")
