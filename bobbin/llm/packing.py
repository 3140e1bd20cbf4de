"""Best-fit packing of documents into training sequences of several permitted lengths.

Each task packs its documents in large runs, longest piece first, so nothing is shuffled and a lost task is
simply done again.  A piece goes into the open sequence that it fills best; where none has room, the
length with the least cost per token is opened; at the end every sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.llm.byte_pairs import encoding
from bobbin.llm.token_files import END_OF_TEXT
from bobbin.sources.tables import read_table

CAPACITIES = (2048, 4096, 8192, 16384)
# Documents are packed in runs of so many; only the last sequences of a run can stay part empty.
RUN = 50_000
# Where tokens are packed, a run ends at so many of them, which a task holds in memory (4 bytes each).
RUN_TOKENS = 8_000_000
SEQUENCES_PER_BATCH = 128


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: a fixed part, its tokens, and attention over them."""
    return 256 + capacity + capacity ** 2 / 65536


def cut_to_capacity(lengths: np.ndarray, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each piece: whole documents, or full sequences and a rest."""
    counts = -(-lengths // largest)
    doc = np.repeat(np.arange(len(lengths)), counts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * largest
    return doc, start, np.minimum(largest, lengths[doc] - start)


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the final capacity of each sequence."""
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    # tokens[n]: all tokens in pieces of at most n tokens, of which those placed are taken off.
    by_length = np.bincount(lengths, weights=lengths, minlength=capacities[-1] + 1)
    tokens = np.cumsum(by_length)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    used: list[int] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit n is set where some sequence has room for n tokens more
    placed = 0
    for piece in order.tolist():
        size = int(lengths[piece])
        placed += size
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            left = tokens[-1] - placed
            room = min((c for c in capacities if c >= size), key=lambda c: sequence_cost(c) / min(
                c, size + min(left, tokens[c - size])))
            number = len(used)
            used.append(0)
        bins[piece], offsets[piece] = number, used[number]
        used[number] += size
        room -= size
        if room:
            with_room.setdefault(room, []).append(number)
            rooms |= 1 << room
    return bins, offsets, np.array(capacities)[np.searchsorted(capacities, used)]


def _packed(batches: Iterator[pa.RecordBatch], capacities: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    part, before = TaskContext.get().partitionId() << 40, 0
    held: list[pa.RecordBatch] = []

    def run() -> pa.RecordBatch:
        nonlocal before
        docs = pa.concat_arrays([b.column(0) for b in held])
        lengths = np.concatenate([b.column(1).to_numpy() for b in held])
        doc, start, length = cut_to_capacity(lengths, max(capacities))
        bins, offsets, sizes = best_fit(length, capacities)
        numbers = part + before + bins
        before += len(sizes)
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(sizes[bins]), pa.array(offsets), docs.take(pa.array(doc)), pa.array(start),
             pa.array(length)], names=["sequence_id", "capacity", "offset", "doc_id", "start", "length"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= RUN:
            yield run()
            held = []
    if held:
        yield run()


def pack_sequences(docs: DataFrame, length: Column | None = None, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """One row for each piece: sequence_id, capacity, offset in it, doc_id, start in the document, length.

    ``length`` is the number of tokens of a row; by default those of a byte-level model, the text's UTF-8 bytes and an
    end mark.  Documents longer than the largest capacity are cut into full sequences and a rest.  Null text is
    empty and still gets its end mark; rows of length 0 or less take no part; repeated rows are packed each.
    """
    if length is None:
        length = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), length.cast("long").alias("length")).where("length > 0")
    return rows.mapInArrow(lambda batches: _packed(batches, capacities),
                           "sequence_id long, capacity long, offset long, doc_id long, start long, length long")


def _sequences(doc_ids: list[int | None], texts: list[np.ndarray], first_id: int, capacities: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Pack the ids of some documents; sequences are numbered from ``first_id``."""
    doc, start, length = cut_to_capacity(np.array([len(ids) for ids in texts]), max(capacities))
    bins, offsets, sizes = best_fit(length, capacities)
    order, ids_of = np.lexsort((offsets, bins)), pa.array(doc_ids, pa.int64())
    borders = np.searchsorted(bins[order], np.arange(len(sizes) + 1))
    for a in range(0, len(sizes), SEQUENCES_PER_BATCH):
        b = min(a + SEQUENCES_PER_BATCH, len(sizes))
        rows, pieces = order[borders[a]:borders[b]], pa.array(borders[a:b + 1] - borders[a], pa.int32())
        tokens = np.concatenate([texts[d][s:s + n] for d, s, n in zip(doc[rows], start[rows], length[rows])])
        filled = np.bincount(bins[rows] - a, weights=length[rows]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(first_id + np.arange(a, b)), pa.array(sizes[a:b]), pa.array(filled),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(filled)]), pa.int32()), pa.array(tokens.astype(np.int32))),
            pa.ListArray.from_arrays(pieces, ids_of.take(pa.array(doc[rows]))), pa.ListArray.from_arrays(pieces, pa.array(start[rows])),
            pa.ListArray.from_arrays(pieces, pa.array(length[rows]))],
            names=["sequence_id", "capacity", "n_tokens", "ids", "doc_ids", "starts", "lengths"])


def _packed_tokens(batches: Iterator[pa.RecordBatch], rank_file: str, end_id: int, capacities: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    encoder, next_id = encoding(rank_file), TaskContext.get().partitionId() << 40
    doc_ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts.append(np.append(encoder.encode_to_numpy(text.as_py(), disallowed_special=()), np.uint32(end_id)))
            doc_ids.append(doc_id)
            held += len(texts[-1])
            if held >= RUN_TOKENS:
                for found in _sequences(doc_ids, texts, next_id, capacities):
                    yield found
                    next_id += found.num_rows
                doc_ids, texts, held = [], [], 0
    if texts:
        yield from _sequences(doc_ids, texts, next_id, capacities)


def pack_tokens(docs: DataFrame, rank_file: str, end_id: int = END_OF_TEXT, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Training sequences of token ids: sequence_id, capacity, n_tokens, ids, and the pieces they are made of.

    ``doc_ids``, ``starts`` (in the document's ids) and ``lengths`` list the pieces in their order; ids beyond ``n_tokens``
    are left to the reader to pad.  Each text is encoded whole, without special tokens, and followed by ``end_id``; null
    text is empty.  Documents longer than the largest capacity are cut into full sequences and a rest; repeated rows are
    packed each.  ``rank_file`` is read on the executors.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(
        lambda batches: _packed_tokens(batches, rank_file, end_id, capacities),
        "sequence_id long, capacity long, n_tokens long, ids array<int>, doc_ids array<long>, starts array<long>, lengths array<long>")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of token ids."""
    return pack_tokens(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
