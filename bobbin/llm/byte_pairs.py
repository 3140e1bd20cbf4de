"""Byte-level BPE encoding that spreads long texts over many tasks, and decoding.

A long text is cut into chunks that overlap.  Each chunk is split into pre-tokens on its own; the first of them may
start in the middle of a word, but within the overlap the borders of two neighbours fall together again, and from the
first common border on the later chunk takes over.  The pieces between those borders are then encoded apart: merges never
cross a border, so their ids in a row are the ids of the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobbin.sources.tables import read_table

# How byte-level texts are split into pre-tokens: contractions, words, numbers, signs and white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a chunk, and how many of them its neighbour also has at least.
CHUNK = 1 << 16
OVERLAP = 256
# A border this close to the end of a chunk could lie elsewhere if the text went on.
UNSURE = 4
# After one of these characters every split has a border, wherever it began.
SURE_BORDER = r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)"
IDS = np.dtype("<u4")


@lru_cache(maxsize=1)
def encoding(rank_file: str):
    """The encoding of a file of base64 tokens and ranks, read once in each process."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def cut(text: str, chunk: int, overlap: int) -> list[tuple[int, int]]:
    """Start and end of every chunk of ``text``; each ends behind a place where the next is sure to agree with it."""
    import regex

    sure, found, start = regex.compile(SURE_BORDER), [], 0
    while True:
        following = start + chunk
        agreed = sure.search(text, following) if following < len(text) else None
        end = len(text) if agreed is None else max(following + overlap, agreed.end() + UNSURE)
        if end >= len(text):
            return [*found, (start, len(text))]
        found.append((start, end))
        # Behind a pre-token longer than a chunk, the next chunk starts with its last character.
        start = following if agreed.end() < following + chunk else agreed.end() - 1


def _cut_texts(batches: Iterator[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, text in enumerate(batch.column(2)):
            text, own = text.as_py(), [c.slice(i, 1) for c in batch.columns[:2]]
            for part, (a, b) in enumerate(cut(text, chunk, overlap)):
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array([part], pa.int32()), pa.array([a], pa.int64()), pa.array([text[a:b]], pa.string())],
                    names=["doc_id", "text_id", "part", "start", "text"])


def _borders(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[pa.RecordBatch]:
    """Where pre-tokens of each chunk end, where the chunk before it (head) or behind it (tail) may agree.

    White space is split by what follows it, so a text is never taken apart right behind white space.
    """
    import regex

    split, sure, kind = regex.compile(PRE_TOKENS), regex.compile(SURE_BORDER), pa.list_(pa.int64())
    space = regex.compile(r"\s")
    for batch in batches:
        head, tail = [], []
        for start, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            ends = np.array([m.end() for m in split.finditer(text) if not space.match(text, m.end() - 1)], dtype=np.int64)
            agreed = sure.search(text)
            head.append(start + ends[ends <= (agreed.end() if agreed else 0)])
            tail.append(start + ends[(ends > chunk) & (ends <= len(text) - UNSURE)])
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(head, kind), pa.array(tail, kind)],
                                         names=["text_id", "part", "head", "tail"])


def _encode(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    """Ids of the text between two characters of every row."""
    encoder = encoding(rank_file)
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch, ids = whole.slice(at, 256), []
            for text, a, b in zip(*(c.to_pylist() for c in batch.columns[3:])):
                ids.append(np.array(encoder.encode_ordinary(text[a:b]), dtype=IDS).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], names=["doc_id", "text_id", "part", "ids"])


@dataclass(frozen=True)
class EncodedTexts:
    """Ids (little-endian, 32 bits each) as rows of doc_id, text_id, part and ids.

    ``whole`` has one row for each text of a single chunk; ``pieces`` has the others, whose rows of one text_id in the
    order of ``part`` make up the text.
    """

    whole: DataFrame
    pieces: DataFrame


def encode_texts(docs: DataFrame, rank_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> EncodedTexts:
    """Encode the whole text of every row of ``docs`` (doc_id, text; other columns are ignored), without special tokens.

    Null text is empty and has no ids.  Repeated rows are encoded each.  ``rank_file`` is read on the executors.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    encoded, long = "doc_id long, text_id string, part int, ids binary", F.length("text") > chunk
    encode = lambda rows: rows.mapInArrow(lambda batches: _encode(batches, rank_file), encoded)
    whole = encode(docs.where(~long).select(
        "doc_id", F.lit(None).cast("string").alias("text_id"), F.lit(0).alias("part"), "text", F.lit(0).alias("a"), F.length("text").alias("b")))
    text_id = F.md5(F.concat_ws(" ", F.col("doc_id").cast("string"), "text"))
    chunks = docs.where(long).select("doc_id", text_id.alias("text_id"), "text").mapInArrow(
        lambda batches: _cut_texts(batches, chunk, overlap), "doc_id long, text_id string, part int, start long, text string"
    ).repartition("text_id", "part")
    borders = chunks.select("text_id", "part", "start", "text").mapInArrow(
        lambda batches: _borders(batches, chunk), "text_id string, part int, head array<long>, tail array<long>")
    order = Window.partitionBy("text_id").orderBy("part")
    met = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    seams = borders.distinct().select("text_id", "part", met.alias("first")).withColumn("next", F.lead("first").over(order))
    pieces = encode(chunks.join(seams, ["text_id", "part"]).select(
        "doc_id", "text_id", "part", "text", F.coalesce(F.col("first") - F.col("start"), F.lit(0)).alias("a"),
        F.coalesce(F.col("next") - F.col("start"), F.length("text")).alias("b")))
    return EncodedTexts(whole, pieces)


class _Digest:
    """Counts and checksums of one text's ids and of the bytes they stand for, taken piece by piece."""

    def __init__(self, doc_id: int | None):
        self.doc_id, self.n, self.ids, self.decoded = doc_id, 0, hashlib.sha256(), hashlib.sha256()

    def add(self, ids: bytes, encoder) -> None:
        self.n += len(ids) // IDS.itemsize
        self.ids.update(ids)
        self.decoded.update(encoder.decode_bytes(np.frombuffer(ids, dtype=IDS).tolist()))

    def row(self) -> tuple:
        return self.doc_id, self.n, self.ids.hexdigest(), self.decoded.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    """One row for every text, from rows sorted by text and part.  Repeated rows have equal parts side by side."""
    encoder, names, kinds = encoding(rank_file), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], (
        pa.int64(), pa.int64(), pa.string(), pa.string())
    rows, text, copies, last = [], None, 0, None

    def result():
        found = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, kinds)], names=names)
        rows.clear()
        return found

    for batch in batches:
        for doc_id, text_id, part, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if last is None or text_id is None or text_id != last[0]:
                rows += [text.row()] * copies if text else []
                text, copies = _Digest(doc_id), 0
                text.add(ids, encoder)
            elif part != last[1]:
                text.add(ids, encoder)
            copies += part == 0
            last = text_id, part
        yield result()
    rows += [text.row()] * copies if text else []
    yield result()


def token_digests(texts: EncodedTexts, rank_file: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every text, the last over the bytes decoded from its ids."""
    in_order = texts.pieces.repartition("text_id").sortWithinPartitions("text_id", "part")
    rows = [x.mapInArrow(lambda batches: _digests(batches, rank_file),
                         "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string") for x in (texts.whole, in_order)]
    return rows[0].unionByName(rows[1])


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode its ids again."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(encode_texts(read_table(spark, sf_dir, "documents"), rank_file), rank_file)
