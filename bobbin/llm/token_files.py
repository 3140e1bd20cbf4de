"""Token ids of whole documents as ORC files.

Documents lie in ascending id order over all files.  Ids are plain integer lists, which ORC
stores run-length encoded; every file has row indexes and a Bloom filter on the document id, so a
reader that wants a few documents skips the other stripes by metadata, and a reader that wants
all of them takes the stripes in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobbin.session import run_folder, shuffle_partitions
from bobbin.sources.tables import read_table

END_OF_TEXT = 2
# A worker starts a new memory of encoded words once the last holds so many, and forgets the one before; words still in
# use move on to the new one.  Two full memories take about 200 MB.
WORDS_KEPT = 600_000
WORDS_PER_TEXT = 1000

# A single space between two words always starts a new token of the byte-level splitter.
_WORD_BORDER = re.compile(r"(?<=\S)(?= \S)")
_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word, remembering each word's ids.

    Byte-level merges never cross the space before a word, so the ids of a text are those of its
    words one after another.  Texts with other spacing are cut only at borders where that holds.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes | None] = {}  # by the word after a space; None: not a plain word
        self.older: dict[str, bytes | None] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # by id: the token begins with a space
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word after a space; many words go to the tokenizer as one text, which costs less."""
        out = []
        for at in range(0, len(words), WORDS_PER_TEXT):
            ids = self._encode([" " + " ".join(words[at:at + WORDS_PER_TEXT])])[0]
            values = np.frombuffer(ids, dtype="<u4")
            starts = np.flatnonzero(self.starts_word[values]) * 4
            out += [ids[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > WORDS_KEPT:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        split = [x.split(" ") for x in texts]
        new = set(chain.from_iterable(split)).difference(known)
        again = [w for w in new if w in older]  # an intersection would walk the whole older memory for each few texts
        known.update(zip(again, map(older.__getitem__, again)))
        new.difference_update(again)
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        known.update(dict.fromkeys(new.difference(plain)))
        known.update(zip(plain, self._encode_words(plain), strict=True))
        heads = self._encode([words[0] for words in split])
        out = []
        for text, words, head in zip(texts, split, heads):
            ids = [head, *map(known.__getitem__, islice(words, 1, None))]
            if None in ids or (len(ids) > 1 and (not words[0] or words[0][-1].isspace())):
                ids = self._encode(_WORD_BORDER.split(text))
            out.append(b"".join(ids))
        return out


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    if tokenizer_file not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    encoder, part, before = _ENCODERS[tokenizer_file], TaskContext.get().partitionId(), 0
    end = np.array([end_id], dtype="<u4").tobytes()
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            ids = [x + end for x in encoder.encode(batch.column(1).fill_null("").to_pylist())]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(before + ends[:-1]),
                 pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"])
            before += int(ends[-1])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_OF_TEXT) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) and write them under ``path``.

    Null text is empty and gives the end id alone; an empty table gives files without rows.  The name of a special
    token in a text is that token, as the tokenizer reads it.
    Repeated ids are kept, in order of their text.  ``tokenizer_file`` is read on the executors.
    """
    n = shuffle_partitions(docs.sparkSession)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text"))
    rows = ordered.mapInArrow(lambda batches: _encoded(batches, tokenizer_file, end_id),
                              "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
    (rows.write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "1000")
     .option("orc.stripe.size", str(64 << 20)).option("orc.compress", "ZSTD").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids.

    A filter on doc_id reaches the ORC reader.  The parts' totals are one row per file.
    """
    rows = spark.read.orc(path)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    first = totals.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("part_first"))
    return rows.join(F.broadcast(first), "part").select(
        "doc_id", (F.col("part_first") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].astype("<u4", copy=False)) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids, from the files."""
    return read_token_files(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of every document and report what they hold."""
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, sf_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_checksums(spark, path)
