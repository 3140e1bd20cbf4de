"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Scored pairs are sorted by one packed key of anchor, falling score and id, and read as a stream.  A positive opens a
window of scores below its own; the rows of other labels that follow fill it.  The stream keeps the open windows of
one anchor and nothing else, however many pairs the anchor has.

Anchors lie in groups of bounded size.  Each task meets one group with a share of all rows and hands on only pairs
that can still matter: its best positives in a first pass, and in a second, with the positives known, the best
negatives of each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobbin.session import shuffle_partitions
from bobbin.sources.tables import read_table

SCALE = 256
ANCHORS_PER_GROUP = 2048
# Rows are scored so many at a time.
ROWS_AT_ONCE = 2048
# Whole numbers up to here are exact as doubles.
EXACT = 1 << 53
# Flips the sign bit, so that the bytes of whole numbers sort like the numbers.
_SIGN = np.uint64(1 << 63)


@dataclass(frozen=True)
class Mining:
    """What to mine: ``positives`` of each anchor, and ``negatives`` of each positive that score no more than it
    and at least ``lowest`` per cent of it."""

    positives: int = 5
    negatives: int = 5
    lowest: int = 80


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products: as doubles where no sum can lose a digit, else as whole numbers."""
    top = float(np.abs(rows).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * rows.shape[1]
    if top < EXACT:
        return (rows.astype(np.float64) @ anchors.T.astype(np.float64)).astype(np.int64)
    return rows @ anchors.T


def _best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the ``k`` highest of their owner, ties to smaller ids."""
    order = np.lexsort((ids, -scores, owner))
    sorted_owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner) < k]


class BestPairs:
    """The best pairs so far of each anchor of a group, for one window of scores per anchor."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.high, self.k = high, k
        self.bar = low.copy()  # a score below this can no longer be among the best
        self.owner, self.ids, self.scores = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, owner: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.bar[owner]) & (scores <= self.high[owner])
        if not fits.any():
            return
        owner, ids, scores = (np.concatenate([old, new[fits]]) for old, new in (
            (self.owner, owner), (self.ids, ids), (self.scores, scores)))
        keep = _best(owner, ids, scores, self.k)
        self.owner, self.ids, self.scores = owner[keep], ids[keep], scores[keep]
        last = np.flatnonzero(np.append(self.owner[1:] != self.owner[:-1], True))
        full = last[np.bincount(self.owner, minlength=len(self.bar))[self.owner[last]] == self.k]
        self.bar[self.owner[full]] = self.scores[full]


class Group:
    """The anchors of one group and the pairs that matter among the rows read so far."""

    def __init__(self, batch: pa.RecordBatch, mining: Mining, same_label: bool):
        self.same_label = same_label
        self.ids, self.labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        self.vectors = _matrix(batch.column("vector"))
        n = len(self.ids)
        if same_label:
            least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max
            self.best = [BestPairs(np.full(n, least), np.full(n, most), mining.positives)]
        else:
            scores = batch.column("positives").to_pylist()
            self.best = []
            for place in range(mining.positives):
                has = np.array([len(x) > place for x in scores])
                high = np.array([x[place] if len(x) > place else 0 for x in scores], dtype=np.int64)
                low = -(-mining.lowest * high // 100)
                # Without a positive the window is empty.
                self.best.append(BestPairs(np.where(has, low, 1), high, mining.negatives))

    def add(self, batch: pa.RecordBatch) -> None:
        ids, labels, vectors = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"))
        for at in range(0, len(ids), ROWS_AT_ONCE):
            part = slice(at, at + ROWS_AT_ONCE)
            scores = _products(vectors[part], self.vectors)
            bar, top = np.min([b.bar for b in self.best], axis=0), np.max([b.high for b in self.best], axis=0)
            alike = labels[part, None] == self.labels[None, :]
            pairs = alike & (ids[part, None] != self.ids[None, :]) if self.same_label else ~alike
            row, owner = np.nonzero(pairs & (scores >= bar) & (scores <= top))
            for best in self.best:
                best.add(owner, ids[part][row], scores[row, owner])

    def found(self) -> pa.RecordBatch:
        owner, ids, scores = (np.concatenate([getattr(b, c) for b in self.best]) for c in ("owner", "ids", "scores"))
        # Windows of one anchor overlap; a pair is handed on once.
        rows = np.unique(np.stack([owner, ids, scores]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[rows[0]]), pa.array(rows[1]), pa.array(rows[2])],
                                          names=["anchor_id", "vec_id", "score"])


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose neighbouring rows agree in ``column``."""
    values = batch.column(column).to_numpy(zero_copy_only=False)
    borders = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    for a, b in zip(borders[:-1], borders[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _matter(batches: Iterator[pa.RecordBatch], mining: Mining, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by meeting, each with its anchors first, and give the pairs that can matter."""
    meeting, anchors, group = None, [], None

    def start():
        return Group(pa.Table.from_batches(anchors).combine_chunks().to_batches()[0], mining, same_label)

    for whole in batches:
        for batch in (x for part in _runs(whole, "meeting") for x in _runs(part, "is_row")):
            if batch.column("meeting")[0].as_py() != meeting:
                if group:
                    yield group.found()
                meeting, anchors, group = batch.column("meeting")[0].as_py(), [], None
            if not batch.column("is_row")[0].as_py():
                anchors.append(batch)
            elif anchors:
                group = group or start()
                group.add(batch)
    if group:
        yield group.found()


def _pairs(rows: DataFrame, anchors: DataFrame, by: list[str], mining: Mining, same_label: bool) -> DataFrame:
    """anchor_id, vec_id and score of the pairs that can matter, from every row with every anchor of its ``by``.

    Each group of anchors meets each share of the rows under a key of its own, so no key gathers them all.
    """
    partitions = shuffle_partitions(rows.sparkSession)
    sizes = anchors.groupBy(*by).agg(F.ceil(F.count("*") / ANCHORS_PER_GROUP).alias("groups"))
    # One row for each kind of row (a vector length, or a length and label).
    sizes = F.broadcast(sizes.withColumn("shares", F.ceil(F.lit(2 * partitions) / F.sum("groups").over(Window.partitionBy()))))
    group, share = F.pmod(F.xxhash64("vec_id"), "groups"), F.pmod(F.xxhash64("vec_id", F.lit(1)), "shares")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["vec_id", "label", "vector", *(["positives"] if not same_label else [])]
    dealt = (anchors.join(sizes, by).withColumn("group", group).withColumn("share", every("shares")).withColumn("is_row", F.lit(False))
             .unionByName(rows.join(sizes, by).withColumn("share", share).withColumn("group", every("groups"))
                          .withColumn("is_row", F.lit(True)), allowMissingColumns=True))
    meeting = dealt.select(F.xxhash64(*by, "group", "share").alias("meeting"), "is_row", *columns)
    return meeting.repartition(partitions, "meeting").sortWithinPartitions("meeting", "is_row").mapInArrow(
        lambda batches: _matter(batches, mining, same_label), "anchor_id long, vec_id long, score long")


def packed_keys(anchor: Column, score: Column, negative: Column, vec_id: Column) -> Column:
    """A binary key that sorts by anchor, falling score, positives first and id."""
    sortable = lambda x: F.unhex(F.lpad(F.hex(x.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0"))
    return F.concat(sortable(anchor), sortable(F.bitwise_not(score)), F.when(negative, F.unhex(F.lit("01"))).otherwise(
        F.unhex(F.lit("00"))), sortable(vec_id))


def _unpack(keys: pa.Array) -> tuple[list[int], ...]:
    fields = np.frombuffer(b"".join(keys.to_pylist()), dtype=[("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
    whole = lambda name: (fields[name].astype(np.uint64) ^ _SIGN).view(np.int64)
    return whole("anchor").tolist(), (~whole("score")).tolist(), fields["negative"].tolist(), whole("id").tolist()


def _windows(batches: Iterator[pa.RecordBatch], mining: Mining) -> Iterator[pa.RecordBatch]:
    """Read packed keys in order; a positive opens a window, a negative goes to every open window it fits."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    current, windows = None, []
    for batch in batches:
        out = []
        for anchor, score, negative, vec_id in zip(*_unpack(batch.column(0))):
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([vec_id, score, 0])
                continue
            for window in windows:
                if window[2] < mining.negatives and mining.lowest * window[1] <= 100 * score:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], vec_id, window[1], score))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, kinds)], names=names)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for every anchor.

    ``embeddings`` has vec_id, embedding and label; other columns are ignored, and ``is_anchor`` selects the anchors by
    vec_id.  A component x counts as floor(256 * x), and a row scores its inner product with the anchor; ties go to the
    smaller id.  The positives are the best other rows of the anchor's label; the negatives of each are the best rows of
    other labels whose score lies in the positive's window.  Rows with a null id or label, or a vector that is null, empty or
    holds a null or non-finite component, take no part.  Vectors meet only those of their length.  Of rows with one id, the
    first by label and vector counts.
    A positive without negatives gives no row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite).groupBy("vec_id").agg(
        F.min(F.struct("label", F.size("embedding").alias("length"), whole.alias("vector"))).alias("row")).select("vec_id", "row.*")
    anchors = rows.where(is_anchor)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = (_pairs(rows, anchors, ["length", "label"], mining, same_label=True).distinct()
                 .withColumn("place", F.row_number().over(best)).where(F.col("place") <= mining.positives).drop("place"))
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("positives"))
    negatives = _pairs(rows, anchors.join(scores, "vec_id"), ["length"], mining, same_label=False).distinct()
    pairs = positives.withColumn("negative", F.lit(False)).unionByName(negatives.withColumn("negative", F.lit(True)))
    keys = pairs.select(packed_keys(*(F.col(c) for c in ("anchor_id", "score", "negative", "vec_id"))).alias("key"))
    # The shuffle sorts by the whole key and deals by its first part, the anchor.
    dealt = keys.repartition(F.substring("key", 1, 8)).sortWithinPartitions("key")
    return dealt.mapInArrow(lambda batches: _windows(batches, mining),
                            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
