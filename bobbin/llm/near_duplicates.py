"""Near-duplicate documents by an LSH forest of sorted MinHash signatures.

Each tree of the forest is one sorted order of the signatures.  Documents that are alike share long
prefixes in some order, so a document's neighbours there are its candidates: in a sparse region
that reaches down to the shortest useful prefix, in a crowded one it stays with the longest.
Crowded regions also compare every member with their most typical one, which finds the original
among its copies without listing pairs of copies.  Links are confirmed on the full shingle sets.

Texts made from one template crowd together without being near duplicates, and a true pair among
them can lie far apart in every order.  So a crowded region whose members are not all linked yet is
compared in full: its members are dealt to blocks, every two blocks meet in one task, and matrix
products count the shingles that each two members share.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.llm.arrow_text import gram_hashes, mix, slices, split_words, word_hashes
from bobbin.llm.components import components
from bobbin.session import run_folder, shuffle_partitions
from bobbin.sources.tables import read_table, write_and_reload

SHINGLE = 5
TREES = 16
DEPTH = 8
# Documents are alike enough to compare once they share so many hashes of a tree's order.
SHORTEST_PREFIX = 4
NEIGHBOURS = 4
# Pairs are compared in full unless two bits of every hash put their similarity so low that at most this
# share of the pairs at the threshold is estimated lower.
MISSED_SHARE = 1e-9
# Bounds of a block of a crowded region, and how many shingles a matrix product counts at once.
BLOCK_DOCUMENTS = 2048
BLOCK_SHINGLES = 2_000_000
COUNTED_AT_ONCE = 2048

_HASHES = TREES * DEPTH
_FACTORS = np.random.default_rng(17).integers(1, 1 << 63, size=_HASHES, dtype=np.uint64) | np.uint64(1)
_KEY_BYTES = 2 * DEPTH


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and the sorted distinct shingle hashes of each row, slice by slice.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    for row, data, offsets in slices(column):
        starts, ends, first = split_words(data, offsets)
        words = word_hashes(data, starts, ends, lower=True)
        grams, sets = gram_hashes(words, size), []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            sets.append(np.unique(grams[a:b - size + 1]) if b - a >= size else gram_hashes(words[a:b], b - a)[:b > a])
        yield row, sets


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, sets in shingle_sets(batch.column(1)):
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            lows = np.zeros((len(sets), _HASHES), dtype=np.uint32)
            sums = np.zeros((2, len(sets)), dtype=np.uint64)
            if len(full):
                every = np.concatenate([sets[i] for i in full])
                at = np.cumsum(sizes[full]) - sizes[full]
                for k, factor in enumerate(_FACTORS):
                    lows[full, k] = np.minimum.reduceat((every * factor) >> np.uint64(32), at)
                sums[0, full] = np.add.reduceat(every, at)
                sums[1, full] = np.add.reduceat(mix(every), at)
            lows = mix(lows.astype(np.uint64) + _FACTORS)
            keys = (lows & np.uint64(0xFFFF)).astype(">u2").tobytes()
            bits = np.unpackbits((lows >> np.uint64(32)).astype(np.uint8)[:, :, None], axis=2)[:, :, :2]
            sketch = np.packbits(bits.reshape(len(sets), -1), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.array(sizes.astype(np.int64)), *map(pa.array, sums.view(np.int64)),
                 _fixed_binary(keys, len(sets), 2 * _HASHES), _fixed_binary(sketch.tobytes(), len(sets), _HASHES // 4)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"])


def _fixed_binary(data: bytes, n: int, width: int) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(width), n, [None, pa.py_buffer(data)]).cast(pa.binary())


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, width)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from two bits of every hash: unlike sets agree on a quarter of them."""
    unlike = a ^ b
    unlike = (unlike | (unlike >> 1)) & 0x55
    return 1 - np.bitwise_count(unlike).sum(axis=1) / _HASHES * 4 / 3


def least_estimate(percent: int) -> float:
    """The lowest estimate at which a pair may still be ``percent`` per cent alike."""
    agree, n = (1 + 3 * percent / 100) / 4, 0
    below = (1 - agree) ** _HASHES
    while below <= MISSED_SHARE and n < _HASHES:
        n += 1
        below += comb(_HASHES, n) * agree ** n * (1 - agree) ** (_HASHES - n)
    return 1 - (_HASHES - n) / _HASHES * 4 / 3


def _neighbours(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among the next rows of a sorted order, and the rows of crowded regions.

    The first and last rows count as crowded, since their region may go on in another task.
    """
    last, begun = None, 0
    for batch in batches:
        tree, key, sketch = batch.column(0).to_numpy(), _rows(batch.column(1), _KEY_BYTES), _rows(batch.column(2), _HASHES // 4)
        doc = batch.column(3).to_numpy()
        fresh = 0
        if last is not None:
            fresh = len(last[3])
            tree, key, sketch, doc = (np.concatenate(x) for x in zip(last, (tree, key, sketch, doc)))
        last = tree[-NEIGHBOURS:], key[-NEIGHBOURS:], sketch[-NEIGHBOURS:], doc[-NEIGHBOURS:]
        prefix = np.ascontiguousarray(key[:, :2 * SHORTEST_PREFIX]).view(np.uint64)[:, 0]
        region = mix(prefix + tree.astype(np.uint64))
        crowded, pairs = np.zeros(len(doc), dtype=bool), []
        for lag in range(1, NEIGHBOURS + 1):
            i = np.flatnonzero(region[lag:] == region[:-lag]) if len(doc) > lag else np.zeros(0, dtype=np.int64)
            if lag == NEIGHBOURS:
                crowded[i], crowded[i + lag] = True, True
            i = i[i + lag >= fresh]
            i = i[estimate(sketch[i], sketch[i + lag]) >= least]
            pairs.append(np.column_stack([doc[i], doc[i + lag]]))
        pairs = np.concatenate(pairs)
        # How many rows nearby have the same whole key: the original of many copies has the most.
        whole = mix(np.ascontiguousarray(key[:, 2 * SHORTEST_PREFIX:]).view(np.uint64)[:, 0] + region)
        _, group, counts = np.unique(whole, return_inverse=True, return_counts=True)
        crowded[fresh:fresh + max(0, NEIGHBOURS - begun)] = True
        begun += len(doc) - fresh
        some = np.flatnonzero(crowded)
        yield _found(pairs, doc[some], region[some], counts[group[some]])
        end = doc[-NEIGHBOURS:], region[-NEIGHBOURS:], counts[group[-NEIGHBOURS:]]
    if last is not None:
        yield _found(np.zeros((0, 2), dtype=np.int64), *end)


def _found(pairs: np.ndarray, doc: np.ndarray, region: np.ndarray, crowd: np.ndarray) -> pa.RecordBatch:
    n, m = len(pairs), len(doc)
    none = lambda k: pa.nulls(k, pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([pairs[:, 0], doc])), pa.concat_arrays([pa.array(pairs[:, 1]), none(m)]),
         pa.concat_arrays([none(n), pa.array(region.view(np.int64))]),
         pa.concat_arrays([none(n), pa.array(crowd.astype(np.int64))])],
        names=["a", "b", "region", "crowd"])


def candidate_pairs(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of document ids that may be ``percent`` per cent alike, and the members (region, doc_id) of crowded regions.

    ``classes`` has doc_id, keys and sketch.
    """
    spark = classes.sparkSession
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.substring("keys", t * _KEY_BYTES + 1, F.lit(_KEY_BYTES)).alias("key")))
    orders = classes.select("doc_id", "sketch", F.inline(trees)).select("tree", "key", "sketch", "doc_id")
    orders = orders.repartitionByRange(shuffle_partitions(spark), "tree", "key", "doc_id").sortWithinPartitions(
        "tree", "key", "doc_id")
    least = least_estimate(percent)
    found = write_and_reload(orders.mapInArrow(
        lambda batches: _neighbours(batches, least), "a long, b long, region long, crowd long"), run_folder(spark, "forest"))
    # A row that two batches or tasks saw comes from each of them.
    crowded = found.where("region is not null").groupBy("region", F.col("a").alias("doc_id")).agg(F.max("crowd").alias("crowd"))
    typical = crowded.groupBy("doc_id").agg(F.sum("crowd").alias("typical"))
    hubs = crowded.join(typical, "doc_id").groupBy("region").agg(
        F.max(F.struct("typical", -F.col("doc_id"))).alias("best")).select("region", (-F.col("best.col2")).alias("hub"))
    spokes = crowded.join(hubs, "region").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    pairs = found.where("region is null").select("a", "b").union(spokes).where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs, crowded.select("region", "doc_id")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, sets in shingle_sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["doc_id", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
            if min(len(x), len(y)) * 100 < percent * max(len(x), len(y)):
                keep.append(False)
                continue
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= percent * (len(both) - shared))
        kept = batch.filter(pa.array(keep, pa.bool_()))
        yield pa.RecordBatch.from_arrays(kept.columns[:2], names=["a", "b"])


def shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and shingles (the sorted hashes as bytes) of the documents whose ids ``wanted`` lists."""
    # The ids grow with the corpus, so they are merged at every size and never broadcast.
    wanted = wanted.distinct().hint("merge")
    return write_and_reload(
        docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"),
        run_folder(docs.sparkSession, "shingle_sets")).dropDuplicates(["doc_id"])


def confirm_pairs(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets overlap by at least ``percent`` of their union."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        lambda batches: _confirmed(batches, percent), "a long, b long")


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members each set numbered in ``left`` shares with each one in ``right``."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses > 1
    row, member = row[common[member]], (np.cumsum(common) - 1)[member[common[member]]]
    order = np.argsort(member, kind="stable")
    row, member = row[order], member[order]
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(common.sum()), COUNTED_AT_ONCE):
        a, b = np.searchsorted(member, [start, start + COUNTED_AT_ONCE])
        has = np.zeros((len(sets), COUNTED_AT_ONCE), dtype=np.float32)
        has[row[a:b], member[a:b] - start] = 1
        counts += has[left] @ has[right].T
    return counts.astype(np.int64)


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between two blocks, or within one: enough of them to join all that belongs together."""
    doc, component, block = (table.column(c).to_numpy() for c in ("doc_id", "component", "block"))
    sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for chunk in table.column("shingles").chunks for s in chunk]
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    if table.column("low")[0].as_py() != table.column("high")[0].as_py() and block.min() == block.max():
        left = left[:0]  # the other block is empty
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets, left, right)
    alike = 100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)
    alike &= component[left][:, None] != component[right]
    _, tree = np.unique(component[right], return_inverse=True)
    links = [np.zeros((0, 2), dtype=np.int64)]
    for i in np.flatnonzero(alike.any(axis=1)):
        near = np.flatnonzero(alike[i])
        trees, first = np.unique(tree[near], return_index=True)
        links.append(np.column_stack([np.full(len(first), doc[left[i]]), doc[right[near[first]]]]))
        tree[np.isin(tree, trees)] = trees[0]
    links = np.concatenate(links)
    return pa.table({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})


def region_links(sets: DataFrame, members: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that are still missing between ``members`` (region, doc_id) of one region.

    ``joined`` has the component of every doc_id that is linked already; regions within one component are done.
    """
    members = members.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).join(
        sets.select("doc_id", (F.length("shingles") / 8).alias("size")), "doc_id")
    blocks = members.groupBy("region").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_SHINGLES)).alias("n_blocks")).where("least < most")
    dealt = members.join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    met = dealt.select("region", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "block", "doc_id", "component").join(sets, "doc_id")
    return met.groupBy("region", "low", "high").applyInArrow(lambda table: _block_links(table, percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked where their sets of five-word shingles (A-Z lower-cased) share ``percent`` per cent
    of their union; a component is named by its smallest id, and that document is kept.  Null, empty and
    wordless texts have no shingles and stand alone.  Equal sets are one class from the start, so that
    exact copies cost nothing further, however many.  Rows with one id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = write_and_reload(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, keys binary, sketch binary"),
        run_folder(spark, "signatures"))
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct("doc_id", "keys", "sketch")).alias("first")).select(*same, "first.*")
    classes = write_and_reload(classes, run_folder(spark, "shingle_classes"))
    pairs, members = candidate_pairs(classes.select("doc_id", "keys", "sketch"), percent)
    pairs = write_and_reload(pairs, run_folder(spark, "pairs"))
    sets = shingles_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(members.select("doc_id")))
    joined = components(confirm_pairs(sets, pairs, percent)).withColumnRenamed("node", "doc_id")
    missing = write_and_reload(region_links(sets, members, joined, percent), run_folder(spark, "region_links"))
    if not missing.isEmpty():
        joined = components(joined.union(missing)).withColumnRenamed("node", "doc_id")
    named = classes.select(*same, "doc_id").join(joined, "doc_id", "left").select(
        *same, F.coalesce("component", "doc_id").alias("component"))
    return signed.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components over all documents, linked from 85 per cent of shared shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), 85)
