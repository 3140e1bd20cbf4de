"""Removal of long passages that an earlier document already has.

Stretches of words that share an anchor are a reference shard.  A suffix automaton of each shard, built
from its distinct stretches in document order, gives for every window of words the first document
that has it; the windows that an earlier document has are then cut from each text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bobbin.llm.arrow_text import slices, split_words, word_hashes
from bobbin.llm.repeats import Repeats, Shard, kept_symbols, repeated_spans
from bobbin.sources.tables import read_table

WINDOW = 50
ANCHOR = 12


class SuffixAutomaton:
    """All word runs of the texts added so far, each with the first text that has it."""

    def __init__(self):
        self.length, self.link, self.next, self.first = [0], [-1], [{}], [None]

    def _state(self, length: int, link: int, following: dict, text: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.first.append(text)
        return len(self.length) - 1

    def _split(self, before: int, symbol: int) -> int:
        """The state reached from ``before`` by ``symbol`` that holds no longer runs than that step gives."""
        target, size = self.next[before][symbol], self.length[before] + 1
        if self.length[target] == size:
            return target
        copy = self._state(size, self.link[target], dict(self.next[target]), self.first[target])
        self.link[target] = copy
        while before >= 0 and self.next[before].get(symbol) == target:
            self.next[before][symbol] = copy
            before = self.link[before]
        return copy

    def add(self, words: list[int], text: int, window: int) -> list[int]:
        """Add a text and return, for each of its windows, the first text that has its words."""
        last, found = 0, []
        for at, symbol in enumerate(words, 1):
            if symbol in self.next[last]:
                last = self._split(last, symbol)
            else:
                new, before = self._state(self.length[last] + 1, 0, {}, text), last
                while before >= 0 and symbol not in self.next[before]:
                    self.next[before][symbol] = new
                    before = self.link[before]
                if before >= 0:
                    self.link[new] = self._split(before, symbol)
                last = new
            if at >= window:
                state = last
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
                found.append(self.first[state])
        return found


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in slices(column):
        starts, ends, first = split_words(data, offsets)
        yield row, word_hashes(data, starts, ends), first


def first_documents(shards: list[Shard], window: int) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """One automaton for each shard, read by the stretches in document order.

    Only the document of a window's first occurrence counts here, so places follow the reader's own.
    """
    for shard in shards:
        automaton, found = SuffixAutomaton(), []
        for i, words in enumerate(shard.texts):
            firsts = np.array(automaton.add(words.tolist(), i, window))
            found.append((np.array(shard.docs)[firsts], np.arange(len(firsts))))
        yield found


REPEATED_PASSAGES = Repeats(WINDOW, ANCHOR, np.uint64, _words, lambda words: words, first_documents)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their spans; the words kept are joined by one space."""
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part, rows = batch.slice(at, 256), []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                words = (text or "").encode().split()
                n = len(words)
                if spans:
                    words = [words[k] for k in np.flatnonzero(kept_symbols(n, spans))]
                    text = b" ".join(words).decode()
                rows.append((text, n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds)), *part.columns[3:]],
                names=["doc_id", "text", "n_words", "n_removed", "kept_sha256", *part.schema.names[3:]])


def remove_repeated_passages(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, text, n_words, n_removed, kept_sha256 and the columns of ``keep`` for every row of ``docs``.

    A word goes where a window of 50 consecutive words around it also starts in a document with a smaller id.
    Windows are judged on the input.  Texts that lose nothing stay as they are; others are their remaining
    words joined by a space.  Null text has no words and stays null.  Rows with one id do not cut each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep)
    spans = repeated_spans(docs.select("doc_id", "text"), REPEATED_PASSAGES, within=False)
    result = StructType.fromDDL("doc_id long, text string, n_words long, n_removed long, kept_sha256 string")
    return docs.join(spans.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans", *keep).mapInArrow(
        _cut, StructType([*result, *docs.select(*keep).schema]))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).drop("text")
