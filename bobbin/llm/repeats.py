"""Where the windows of all documents occur first, found shard by shard.

Every window of consecutive symbols is given to the run of symbols in it with the smallest hash, its
anchor.  Neighbouring windows with one anchor form a stretch.  Equal windows choose equal anchors, so a
repeat can only lie in stretches that share an anchor, and each window is in exactly one stretch.  The
distinct stretches of an anchor are a shard, which a string index in one task resolves; equal stretches
enter it once, however many there are.  Where a shard has too many of them, they are cut into parts whose
windows lie alike around the anchor, and longer text that all windows of a part share takes the anchor's place.

Most anchors occur once.  Documents are read first to count anchors alone, then to find the stretches of those that are
repeated, and once more for the text of those distinct ones that share an anchor with others; parts are cut from that text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bobbin.llm.arrow_text import _BASE, _INVERSE, _powers, gram_hashes, mix
from bobbin.llm.bitmaps import bucket_bitmap, in_bitmap
from bobbin.session import run_folder
from bobbin.sources.tables import write_and_reload

STRETCH = "doc_id long, start int, windows int, anchor long, content long"
# Repeated anchors are marked in a bitmap of 32 MB whatever the size of the corpus.  An anchor that only shares its bucket
# with a repeated one is found out by the exact count that follows.
ANCHOR_BUCKETS = 1 << 28
RUNS = "array<struct<place:int,doc:long,at:int>>"


@dataclass(frozen=True)
class Shard:
    """Distinct stretches with one anchor, in order of their first document and place in it."""

    anchor: int
    docs: list[int]
    starts: list[int]
    texts: list[np.ndarray]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat: the symbols of a text, the window, and the index that resolves shards.

    ``symbols`` gives, part by part of a text column, the first row, an array of symbols of type ``symbol``, and each
    row's first symbol; ``values`` gives a 64-bit value of each symbol.  ``resolve`` takes shards and gives, for every
    stretch of each, the first document and place of each of its windows.
    """

    window: int
    anchor: int
    symbol: type
    symbols: Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]
    values: Callable[[np.ndarray], np.ndarray]
    resolve: Callable[[list[Shard], int], Iterator[list[tuple[np.ndarray, np.ndarray]]]]
    # A shard with more distinct stretches is too large for one index and is cut into parts.
    largest_shard: int = 500
    # How many windows a part may have, cut after cut; parts of one window that share a key are equal.
    part_windows: tuple[int, ...] = (16, 4, 1)
    # Shards are resolved together up to so many symbols.
    batch: int = 1 << 19


def spans_hash(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of symbols."""
    total = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _powers(_BASE, len(symbols)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(symbols) + 1)[starts] + (ends - starts).astype(np.uint64))


def stretches(symbols: np.ndarray, first: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Row, start, number of windows, anchor and content hash of every stretch.

    ``symbols`` holds 64-bit values of all rows' symbols, ``first`` each row's first symbol and the end.
    """
    lows = gram_hashes(symbols, gram)
    n = len(symbols) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    lows, place, seen = lows.copy(), np.arange(len(lows)), 1
    want = length - gram + 1
    while seen < want:  # the smallest hash of ever longer runs, the leftmost where equal
        step = min(seen, want - seen)
        better = lows[step:] < lows[:-step]
        lows = np.where(better, lows[step:], lows[:-step])
        place = np.where(better, place[step:], place[:-step])
        seen += step
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    whole = np.arange(n) + length <= first[1:][row]
    new = np.ones(n, dtype=bool)
    new[1:] = (place[1:n] != place[:n - 1]) | (row[1:] != row[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new & whole)
    borders = np.flatnonzero(new | ~whole)
    after = np.append(borders, n)[np.searchsorted(borders, starts, side="right")]
    return row[starts], starts - first[:-1][row[starts]], after - starts, lows[starts], spans_hash(
        symbols, starts, after + length - 1)


def _anchors(batches: Iterator[pa.RecordBatch], kind: Repeats) -> Iterator[pa.RecordBatch]:
    """The anchor of every stretch."""
    for batch in batches:
        for _, symbols, first in kind.symbols(batch.column(0)):
            anchor = stretches(kind.values(symbols), first, kind.window, kind.anchor)[3]
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64))], names=["anchor"])


def _found(batches: Iterator[pa.RecordBatch], kind: Repeats, repeated) -> Iterator[pa.RecordBatch]:
    """The stretches whose anchor is in the bitmap."""
    for batch in batches:
        for at, symbols, first in kind.symbols(batch.column(1)):
            found = stretches(kind.values(symbols), first, kind.window, kind.anchor)
            may = in_bitmap(repeated.value, found[3] & np.uint64(ANCHOR_BUCKETS - 1))
            row, start, windows, anchor, content = (x[may] for x in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at + row)), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                names=["doc_id", "start", "windows", "anchor", "content"])


def repeated_stretches(docs: DataFrame, kind: Repeats) -> DataFrame:
    """The stretches of ``docs`` (doc_id, text) whose anchor is repeated, and a few others."""
    spark = docs.sparkSession
    anchors = docs.select("text").mapInArrow(lambda batches: _anchors(batches, kind), "anchor long")
    twice = anchors.groupBy("anchor").count().where("count > 1")
    repeated = spark.sparkContext.broadcast(bucket_bitmap(
        twice.select(F.col("anchor").bitwiseAND(F.lit(ANCHOR_BUCKETS - 1)).alias("bucket")), ANCHOR_BUCKETS))
    return write_and_reload(docs.mapInArrow(lambda batches: _found(batches, kind, repeated), STRETCH), run_folder(spark, "found"))


def _present(wanted: list[list[dict]], values: np.ndarray, first: np.ndarray, kind: Repeats) -> list[tuple[int, int, dict]]:
    """Row, first symbol and entry of each wanted stretch.

    Rows that share a document's id but not its text are passed over.
    """
    rows = np.repeat(np.arange(len(wanted)), [len(x) for x in wanted])
    wholes = [x for row in wanted for x in row]
    start, windows, content = (np.array([x[c] for x in wholes], dtype=np.int64) for c in ("start", "windows", "content"))
    begin = first[rows] + start
    end = begin + windows + kind.window - 1
    there = np.flatnonzero(end <= first[rows + 1])
    there = there[spans_hash(values, begin[there], end[there]).view(np.int64) == content[there]]
    return [(int(rows[k]), int(begin[k]), wholes[k]) for k in there]


def _texts(batches: Iterator[pa.RecordBatch], kind: Repeats) -> Iterator[pa.RecordBatch]:
    """Symbols of the wanted stretches."""
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    for batch in batches:
        wanted = batch.column(2).to_pylist()
        for at, symbols, first in kind.symbols(batch.column(1)):
            out = [(batch.column(0)[at + i].as_py(), x["start"], x["windows"], x["anchor"], x["content"],
                    symbols[begin:begin + x["windows"] + kind.window - 1].tobytes())
                   for i, begin, x in _present(wanted[at:at + len(first) - 1], kind.values(symbols), first, kind)]
            columns = zip(*out) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["doc_id", "start", "windows", "anchor", "content", "symbols"])


def _parts(batches: Iterator[pa.RecordBatch], kind: Repeats, width: int) -> Iterator[pa.RecordBatch]:
    """Cut stretches where the anchor's place in the window passes a multiple of ``width``.

    Parts of one window that share a key are equal, so nobody reads their symbols and they have none.
    """
    for batch in batches:
        cut, texts = [], []
        for number, text in enumerate(batch.column(5).to_pylist()):
            symbols = np.frombuffer(text, dtype=kind.symbol)
            values, windows = kind.values(symbols), len(symbols) - kind.window + 1
            anchor = int(gram_hashes(values[:kind.window], kind.anchor).argmin())
            block = (anchor - np.arange(windows)) // width
            begin = np.flatnonzero(np.diff(block, prepend=-1))
            size, shared = np.diff(begin, append=windows), anchor - block[begin] * width
            end = begin + size + kind.window - 1
            cut.append(np.stack([np.full(len(begin), number), begin, size,
                                 spans_hash(values, shared, shared + kind.window - width + 1).view(np.int64),
                                 spans_hash(values, begin, end).view(np.int64)]))
            texts += [symbols[i:j].tobytes() if width > 1 else None for i, j in zip(begin.tolist(), end.tolist())]
        whole, place, windows, anchor, content = np.concatenate(cut, axis=1) if cut else np.zeros((5, 0), dtype=np.int64)
        doc, start, _, whole_anchor, whole_content = (c.take(pa.array(whole)) for c in batch.columns[:5])
        yield pa.RecordBatch.from_arrays(
            [doc, pa.array((start.to_numpy() + place).astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(anchor),
             pa.array(content), pa.array(texts, pa.binary()), whole_anchor, whole_content, pa.array(place.astype(np.int32))],
            names=["doc_id", "start", "windows", "anchor", "content", "symbols", "whole_anchor", "whole_content", "place"])


def _runs(docs: np.ndarray, at: np.ndarray) -> list[dict]:
    """First occurrences of windows in a row, one entry where they too follow each other."""
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (at[1:] != at[:-1] + 1)
    return [{"place": int(i), "doc": int(docs[i]), "at": int(at[i])} for i in np.flatnonzero(new)]


def _resolved(batches: Iterator[pa.RecordBatch], kind: Repeats) -> Iterator[pa.RecordBatch]:
    """Resolve the shards of a partition that is sorted by anchor, document and place."""
    shards, contents, size = [], [], 0

    def results():
        runs = [_runs(*x) for firsts in kind.resolve(shards, kind.window) for x in firsts]
        anchors = np.repeat([s.anchor for s in shards], [len(s.docs) for s in shards])
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(contents, pa.int64()), pa.array(runs, pa.list_(pa.struct(
                [("place", pa.int32()), ("doc", pa.int64()), ("at", pa.int32())])))], names=["anchor", "content", "runs"])

    for batch in batches:
        for anchor, content, doc, start, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not shards or shards[-1].anchor != anchor:
                if size >= kind.batch:
                    yield results()
                    shards, contents, size = [], [], 0
                shards.append(Shard(anchor, [], [], []))
            text = np.frombuffer(text, dtype=kind.symbol)
            for held, x in ((shards[-1].docs, doc), (shards[-1].starts, start), (shards[-1].texts, text), (contents, content)):
                held.append(x)
            size += len(text)
    if shards:
        yield results()


def _with_texts(docs: DataFrame, stretches: DataFrame, kind: Repeats) -> DataFrame:
    """Stretches with their symbols, read from the documents they are in."""
    wanted = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "content")).alias("wanted"))
    return docs.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        lambda batches: _texts(batches, kind), f"{STRETCH}, symbols binary")


def first_occurrences(found: DataFrame, kind: Repeats, part_windows: tuple[int, ...], docs: DataFrame | None = None) -> DataFrame:
    """For every stretch whose anchor is repeated, (anchor, content, runs): where its windows occur first.

    Stretches come with their symbols, or without them and with the documents to read them from.
    """
    spark, key = found.sparkSession, ["anchor", "content"]
    shards = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
    shards = write_and_reload(shards.where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("alone")),
                              run_folder(spark, "anchors"))
    # Equal stretches become one before they meet their anchor, so a common line brings one row.
    distinct = found.groupBy(*key).agg(F.min(F.struct(*(c for c in (
        "doc_id", "start", "windows", "symbols") if c in found.columns))).alias("at"))
    contents = write_and_reload(distinct.join(shards, "anchor").select(*key, "alone", "at.*"), run_folder(spark, "stretches"))
    own = F.array(F.struct(F.lit(0).alias("place"), F.col("doc_id").alias("doc"), F.col("start").alias("at"))).cast(RUNS)
    alone = contents.where("alone").select(*key, own.alias("runs"))
    shared = contents.where("not alone").drop("alone")
    if docs is not None:
        shared = write_and_reload(_with_texts(docs, shared, kind), run_folder(spark, "texts"))
    crowded = write_and_reload(shared.groupBy("anchor").count().where(F.col("count") > kind.largest_shard).select("anchor"),
                               run_folder(spark, "crowded"))
    firsts = alone.union(shared.join(crowded, "anchor", "left_anti").select(*key, "doc_id", "start", "symbols").repartition(
        "anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(
        lambda batches: _resolved(batches, kind), f"anchor long, content long, runs {RUNS}"))
    if part_windows and not crowded.isEmpty():
        large = shared.join(crowded, "anchor", "left_semi").select("doc_id", "start", "windows", *key, "symbols")
        parts = write_and_reload(large.mapInArrow(
            lambda batches: _parts(batches, kind, part_windows[0]),
            f"{STRETCH}, symbols binary, whole_anchor long, whole_content long, place int"), run_folder(spark, "parts"))
        # A part that meets no other is itself where its windows occur first.
        placed = parts.withColumnRenamed("place", "part_place").join(
            first_occurrences(parts, kind, part_windows[1:]), key, "left").select(
            "whole_anchor", "whole_content", F.transform(F.coalesce("runs", own), lambda run: F.struct(
                (F.col("part_place") + run["place"]).alias("place"), run["doc"].alias("doc"), run["at"].alias("at"))).alias("runs"))
        firsts = firsts.union(placed.groupBy("whole_anchor", "whole_content").agg(
            F.array_sort(F.flatten(F.collect_list("runs")))))
    return write_and_reload(firsts, run_folder(spark, "first_occurrences"))


def repeated_spans(docs: DataFrame, kind: Repeats, within: bool) -> DataFrame:
    """doc_id and spans: the runs of symbols of each document that earlier text already has.

    ``docs`` has doc_id (long) and text.  Earlier text is that of documents with a smaller id and, where ``within`` is
    set, also the same document before.  Spans hold start and end, may overlap, and come for documents that have any.
    """
    found = repeated_stretches(docs, kind)
    firsts = first_occurrences(found, kind, kind.part_windows, docs)
    ends = F.transform("runs", lambda run, i: F.struct(
        (F.col("start") + run["place"]).alias("start"),
        (F.col("start") + F.coalesce(F.get("runs", i + 1)["place"], F.col("windows")) + kind.window - 1).alias("end"),
        ((run["doc"] < F.col("doc_id")) | (F.lit(within) & (run["doc"] == F.col("doc_id"))
                                           & (run["at"] < F.col("start") + run["place"]))).alias("late")))
    spans = found.join(firsts, ["anchor", "content"]).select(
        "doc_id", F.explode(F.filter(ends, lambda x: x["late"])).alias("span"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("span.start", "span.end")).alias("spans"))


def kept_symbols(n: int, spans: list[dict] | None) -> np.ndarray:
    """Which of a text's ``n`` symbols lie outside its spans."""
    gone = np.zeros(n + 1, dtype=np.int32)
    for s in spans or ():
        gone[s["start"]] += 1
        gone[s["end"]] -= 1
    return np.cumsum(gone)[:-1] == 0
