"""Phrases whose words occur together far more often than apart, mined by prefix-free parsing.

Texts are cut into chunks wherever a run of ``OVERLAP`` words has a hash of the right form; the next chunk starts
with that same run.  Equal passages are cut alike, so the distinct chunks and how often each occurs are a
dictionary that states repeated text once.  Phrases are counted inside distinct chunks, times the chunk's
frequency; one that starts in the run shared with the next chunk is left to that chunk.

A first pass counts phrases of up to ``COUNTED`` words in hash buckets.  A bucket that stays below the smallest count
wanted rules out all that fall into it, and every longer phrase around them, so the second pass names and counts few
phrases.  Common words make most pairs common too, but not most runs of three, which is why these are counted as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobbin.llm.arrow_text import gram_hashes, mix, slices, split_words, word_hashes
from bobbin.llm.bitmaps import bucket_bitmap, in_bitmap
from bobbin.session import run_folder
from bobbin.sources.tables import read_table, write_and_reload

LONGEST = 5
# Chunks share one word less than the longest phrase, so that each phrase lies whole in the chunk it starts in.
OVERLAP = LONGEST - 1
# About how many words lie between two places where texts are cut.
CHUNK_WORDS = 64
LEAST_COUNT = 100
BEST = 2000
# Longest phrases of the first pass.
COUNTED = 3
# Buckets of the first pass: their bitmap takes 8 MB whatever the size of the corpus.
BUCKETS = 1 << 26
# A task hands on its counts once it holds so many.
HELD = 1 << 22
NO_LANGUAGE = "und"

# A-Z lower-cased, tabs as spaces, and every character that ends a piece as a line feed.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = 32
_PLAIN[[*b".,;:!?\n\x0b\x0c\r"]] = 10


def _chunks(batches: Iterator[pa.RecordBatch], chunk_words: int) -> Iterator[pa.RecordBatch]:
    """Language, text and whether it is the last of its document, for every chunk."""
    for batch in batches:
        for at, data, offsets in slices(batch.column(1)):
            text = _PLAIN[data]
            starts, ends, first = split_words(text, offsets)
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            runs = gram_hashes(word_hashes(text, starts, ends), OVERLAP)
            cuts = np.flatnonzero(runs % np.uint64(chunk_words) == 0)
            cuts = cuts[cuts + OVERLAP <= first[1:][row[cuts]]]
            begin = np.union1d(cuts, first[:-1][np.diff(first) > 0])
            end = np.append(begin[1:], len(starts))[:len(begin)]
            last = end == first[1:][row[begin]]
            a, b = starts[begin], ends[np.where(last, end, end + OVERLAP) - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at + row[begin])),
                 pa.array([text[i:j].tobytes() for i, j in zip(a.tolist(), b.tolist())], pa.binary()).cast(pa.string()),
                 pa.array(last), pa.array(end - begin)],
                names=["lang", "chunk", "last", "words"])


@dataclass
class Words:
    """The words of some chunks of the dictionary, one array entry for each."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    language: np.ndarray  # row of the chunk's language
    salt: np.ndarray  # a value of the language, so that equal phrases of two languages differ
    weight: np.ndarray  # how often the chunk occurs
    left: np.ndarray  # words from this one to the end of its piece
    counts: np.ndarray  # whether phrases that start here belong to this chunk

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every run of ``size`` words, and which runs lie in one piece."""
        n = max(0, len(self.hashes) - size + 1)
        return mix(gram_hashes(self.hashes, size) + self.salt[:n] + np.uint64(size)), self.left[:n] >= size


def _dictionary_words(batch: pa.RecordBatch) -> Iterator[Words]:
    """Read rows of lang, chunk, last and copies."""
    last, copies = batch.column(2).to_numpy(zero_copy_only=False), batch.column(3).to_numpy()
    names = batch.column(0).dictionary_encode()
    salts = np.array([zlib.crc32(x.encode()) << 20 for x in names.dictionary.to_pylist()], dtype=np.uint64)
    salts = salts[names.indices.to_numpy()]
    for at, text, offsets in slices(batch.column(1)):
        starts, ends, first = split_words(text, offsets)
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        piece = np.cumsum(text == 10)[starts] if len(starts) else starts
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
        borders = np.append(np.flatnonzero(new), len(starts))
        here, number = at + row, np.arange(len(starts))
        yield Words(text, starts, ends, word_hashes(text, starts, ends), here, salts[here], copies[here],
                    borders[np.cumsum(new)] - number, last[here] | (number < first[1:][row] - OVERLAP))


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's weights."""
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[firsts], np.add.reduceat(weights[order], firsts) if len(keys) else weights


def _bucket_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """How often the phrases of each bucket occur, as sums of this task."""
    held, size = [], 0

    def sums():
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(counts)], names=["bucket", "n"])

    for batch in batches:
        for words in _dictionary_words(batch):
            for length in range(1, COUNTED + 1):
                keys, whole = words.phrases(length)
                own = np.flatnonzero(whole & words.counts[:len(keys)])
                held.append(((keys[own] % np.uint64(buckets)).astype(np.uint32), words.weight[own]))
                size += len(own)
            if size >= HELD:
                yield sums()
                held, size = [], 0
    if held:
        yield sums()


def _frequent_buckets(counted: DataFrame, least: int, buckets: int) -> np.ndarray:
    """A bitmap of the buckets that occur at least ``least`` times; its size follows ``buckets`` alone."""
    full = counted.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return bucket_bitmap(full, buckets)


def _phrase_counts(batches: Iterator[pa.RecordBatch], bitmap, buckets: int) -> Iterator[pa.RecordBatch]:
    """Language, phrase, number of words and sum of this task for phrases that may be frequent."""
    bits, names, held = bitmap.value, {}, []

    def sums():
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*held)))
        lang, phrase, length = zip(*map(names.__getitem__, keys.tolist()))
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(length, pa.int32()),
             pa.array(counts)], names=["lang", "phrase", "size", "n"])

    for batch in batches:
        languages = batch.column(0).to_pylist()
        for words in _dictionary_words(batch):
            may = None
            for length in range(1, LONGEST + 1):
                keys, whole = words.phrases(length)
                if may is not None:  # so must be the phrases without the last and without the first word
                    whole = whole & may[:len(keys)] & may[1:len(keys) + 1]
                may = whole & in_bitmap(bits, keys % np.uint64(buckets)) if length <= COUNTED else whole
                own = np.flatnonzero(may & words.counts[:len(keys)])
                if not len(own):
                    continue
                found, at = np.unique(keys[own], return_index=True)
                held.append((keys[own], words.weight[own]))
                for key, i in zip(found.tolist(), own[at].tolist()):
                    if key not in names:
                        span = words.text[words.starts[i]:words.ends[i + length - 1]].tobytes()
                        names[key] = languages[words.language[i]], b" ".join(span.split()), length
            if len(held) > 1 and sum(len(x[0]) for x in held) >= HELD:
                yield sums()
                names, held = {}, []
    if held:
        yield sums()


def parse_texts(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The dictionary of ``docs`` (text, lang): lang, chunk, last, words and copies for every distinct chunk.

    ``words`` is the number of words that belong to the chunk and not to the one after it.  Null text is empty and
    gives no chunk; a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    chunks = texts.mapInArrow(lambda batches: _chunks(batches, chunk_words), "lang string, chunk string, last boolean, words long")
    return chunks.groupBy("lang", "chunk", "last", "words").agg(F.count("*").alias("copies"))


def count_phrases(dictionary: DataFrame, least: int = LEAST_COUNT, buckets: int = BUCKETS) -> DataFrame:
    """lang, phrase, size and n for all phrases of up to five words that occur ``least`` times or more in a language."""
    chunks = dictionary.select("lang", "chunk", "last", "copies")
    counted = chunks.mapInArrow(lambda batches: _bucket_counts(batches, buckets), "bucket int, n long")
    bitmap = dictionary.sparkSession.sparkContext.broadcast(_frequent_buckets(counted, least, buckets))
    phrases = chunks.mapInArrow(lambda batches: _phrase_counts(batches, bitmap, buckets),
                                "lang string, phrase string, size int, n long")
    return phrases.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def score_collocations(phrases: DataFrame, totals: DataFrame, best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases of two words and more: lang, rank, phrase, a, l, r, n and score.

    ``phrases`` comes from ``count_phrases`` and ``totals`` holds lang and n, its number of words.  A phrase scores
    floor(1000 * a * n / (l * r)) at its weakest cut, where ``a``, ``l`` and ``r`` count the phrase and the parts before
    and after the cut.  A phrase that never occurs outside a longer one of the table is left out.
    """
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    several = phrases.where("size > 1")
    # Counts never grow with length, so only phrases with one word more can match a phrase's count.
    within = several.where("size > 2").select("lang", F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"), F.col("n").alias("longer"))
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = several.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n").select(
        "lang", "phrase", "size", F.col("n").alias("a"))
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("before"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("after"))
    parts = phrases.select("lang", "phrase", "n")
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l")), ["lang", "before"])
            .join(parts.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r")), ["lang", "after"])
            .join(F.broadcast(totals), "lang"))  # one row for each language
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    above, below = F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"], exact["l"] * exact["r"]
    scored = cuts.withColumns({"above": above.cast("decimal(38,0)"), "below": below.cast("decimal(38,0)")}).withColumn(
        "score", F.expr("above div below"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST, chunk_words: int = CHUNK_WORDS,
                      buckets: int = BUCKETS) -> DataFrame:
    """The strongest phrases of two to five words in each language of ``docs`` (text, lang; other columns are ignored).

    Words are runs of characters other than spaces and tabs, with A-Z lower-cased, in pieces that end at
    ``. , ; : ! ?`` and line breaks; phrases do not cross pieces.  Repeated rows count each time.  An empty table and
    texts without words give no phrases.
    """
    spark = docs.sparkSession
    dictionary = write_and_reload(parse_texts(docs, chunk_words), run_folder(spark, "phrase_dictionary"))
    phrases = write_and_reload(count_phrases(dictionary, least, buckets), run_folder(spark, "phrases"))
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("copies")).alias("n"))
    return score_collocations(phrases, totals, best)


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))
