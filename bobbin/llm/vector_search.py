"""Exact top-k inner-product search that reads sorted lists and never looks a vector up at random.

Candidates and queries lie in blocks of bounded size; every pair of blocks is one small task row.
Within a pair each dimension is a list of the block's candidates sorted by component.  The lists
are read from the end that a query's sign favours; what has been read gives a lower and an upper
bound of every score.  Reading stops when few candidates can still qualify, and their scores are
then resolved exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobbin.sources.tables import read_table

SCALE = 256
CANDIDATES_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 512
# Shares of the lists that are read before the bounds are looked at again.  Vectors without a few large
# components are told apart only near the ends of the lists.
DEPTHS = (1 / 8, 1 / 3, 9 / 10)
# Reading stops when the share of pairs still open is at most this.
OPEN_SHARE = 0.05


def still_open(values: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which candidates (rows) can be among each query's ``k`` best, by what was read of the lists.

    ``own`` marks the pairs of a query with itself, which do not count.
    """
    n = len(values)
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    order = np.argsort(-values, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    highest, lowest = values.max(axis=0), values.min(axis=0)
    open_pairs = ~own
    for share in DEPTHS:
        depth = int(n * share)
        if depth == 0 or n <= k + 1:
            continue
        top, bottom = place < depth, place >= n - depth
        at_top = np.take_along_axis(values, order[depth - 1:depth], axis=0)
        at_bottom = np.take_along_axis(values, order[n - depth:n - depth + 1], axis=0)
        # What is not read yet lies between the last value read and the far end of its list.
        most = np.where(top, values, at_top) @ up.T + np.where(bottom, values, at_bottom) @ down.T
        least = np.where(top, values, lowest) @ up.T + np.where(bottom, values, highest) @ down.T
        slack = 1e-9 * (1 + np.abs(most).max())
        least[own] = -np.inf
        bar = np.partition(least, n - k, axis=0)[n - k]
        open_pairs = ~own & (most >= bar - slack)
        if open_pairs.mean() <= OPEN_SHARE:
            break
    return open_pairs


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, candidate row and score of each query's ``k`` best candidates, ties to smaller ids."""
    n = len(ids)
    values = vectors.astype(np.float64)
    own = ids[:, None] == query_ids[None, :]
    open_pairs = still_open(values, queries, own, k)
    if open_pairs.mean() <= OPEN_SHARE:
        row, query = np.nonzero(open_pairs)
        score = np.einsum("ij,ij->i", vectors[row], queries[query])
    else:  # the lists are read to their ends: a bar from whole sums, with room for their rounding
        whole = values @ queries.T.astype(np.float64)
        slack = 1e-9 * (1 + np.abs(whole).max())
        whole[own] = -np.inf
        bar = np.partition(whole, n - k, axis=0)[n - k] if n > k else np.full(len(queries), -np.inf)
        row, query = np.nonzero(~own & (whole >= bar - slack))
        score = np.einsum("ij,ij->i", vectors[row], queries[query])
    best = np.lexsort((ids[row], -score, query))
    row, query, score = row[best], query[best], score[best]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], row[keep], score[keep]


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors.flatten()), -1).astype(np.int64)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, vectors, query_ids, queries = (batch.column(c).slice(i, 1) for c in range(4))
            ids, query_ids = ids.flatten().to_numpy(), query_ids.flatten().to_numpy()
            query, row, score = nearest_in_block(ids, _matrix(vectors), query_ids, _matrix(queries), k)
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(ids[row]), pa.array(score)],
                                             names=["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame, size: int, names: tuple[str, str, str]) -> DataFrame:
    """Rows of one vector length in blocks of about ``size``: length, block, ids and vectors."""
    n_blocks = F.broadcast(vectors.groupBy("length").agg(F.ceil(F.count("*") / size).alias("n_blocks")))
    dealt = vectors.join(n_blocks, "length").withColumn(names[0], F.pmod(F.xxhash64("vec_id"), "n_blocks"))
    packed = F.collect_list(F.struct("vec_id", "whole"))
    return dealt.groupBy("length", names[0]).agg(packed.alias("packed")).select(
        "length", names[0], F.col("packed.vec_id").alias(names[1]), F.col("packed.whole").alias(names[2]))


def top_k(embeddings: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every row that ``is_query`` selects.

    ``embeddings`` has vec_id and embedding; other columns are ignored.  A component x counts as
    floor(256 * x).  A row is no partner of its own id; only vectors of one length are compared; vectors
    that are null, empty or hold a null or non-finite component take no part.  Returns query_id, rank,
    vec_id and score; ties go to the smaller vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.size("embedding").alias("length"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("whole"))
    candidates = _blocks(vectors, CANDIDATES_PER_BLOCK, ("block", "ids", "vectors"))
    queries = _blocks(vectors.where(is_query), QUERIES_PER_BLOCK, ("query_block", "query_ids", "queries"))
    # Each candidate block meets each query block under a key of its own, so no key gathers them all.
    last = F.broadcast(queries.groupBy("length").agg(F.max("query_block").alias("last")))
    wanted = candidates.join(last, "length").withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("last"))))
    pairs = wanted.repartition("block", "query_block").join(queries, ["length", "query_block"]).select(
        "ids", "vectors", "query_ids", "queries")
    found = pairs.mapInArrow(
        lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
