"""Language identification by a small convolutional network over bytes.

A document is cut into windows of fixed length.  Filters of several widths slide over a window's
byte embeddings, each filter's highest value is kept, and a softmax layer gives the language.  The
network is trained in numpy on a bounded sample of labelled windows; because a filter is linear up
to its pooling, it is applied as sums of per-byte tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bobbin.llm.arrow_text import slices
from bobbin.sources.tables import read_table

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
# Bounds of the training sample: documents expected for each language, and windows of each document.
DOCUMENTS_PER_LANGUAGE = 500
WINDOWS_PER_DOCUMENT = 4


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every row cut into windows: bytes padded with spaces, row of each window, bytes it covers."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[:-1][row] + number * WINDOW
    length = np.minimum(WINDOW, offsets[1:][row] - start)
    padded = np.concatenate([data, np.full(WINDOW, 32, dtype=np.uint8)])
    cut = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start]
    cut = np.where(np.arange(WINDOW) < length[:, None], cut, np.uint8(32))
    return cut, row, length


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]  # one per width: (width * embedding, filters)
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 400,
              batch: int = 128, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
        """Adam on the cross-entropy; gradients pass through each filter's highest position only."""
        rng = np.random.default_rng(seed)
        shapes = [(256, EMBEDDING), *((w * EMBEDDING, FILTERS) for w in WIDTHS),
                  (FILTERS * len(WIDTHS), len(languages)), (len(languages),)]
        weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(windows), batch)
            text, truth = windows[pick], labels[pick]
            vectors = weights[0][text]
            pooled, patches = [], []
            for width, kernel in zip(WIDTHS, weights[1:-2]):
                n = WINDOW - width + 1
                grams = np.concatenate([vectors[:, j:n + j] for j in range(width)], axis=2)
                values = grams @ kernel
                top = values.argmax(axis=1)
                pooled.append(np.take_along_axis(values, top[:, None], axis=1)[:, 0])
                patches.append((np.take_along_axis(grams[:, :, None], top[:, None, :, None], axis=1)[:, 0], top))
            hidden = np.concatenate(pooled, axis=1)
            error = _softmax(hidden @ weights[-2] + weights[-1])
            error[np.arange(batch), truth] -= 1
            error /= batch
            back = error @ weights[-2].T
            slopes = [np.zeros_like(weights[0]), *(None for _ in WIDTHS), hidden.T @ error, error.sum(axis=0)]
            for i, (width, (patch, top)) in enumerate(zip(WIDTHS, patches)):
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                slopes[1 + i] = np.einsum("bfe,bf->ef", patch, part)
                into = (part[:, :, None] * weights[1 + i].T[None]).reshape(batch, FILTERS, width, EMBEDDING)
                for j in range(width):
                    np.add.at(slopes[0], np.take_along_axis(text, top + j, axis=1), into[:, :, j])
            for w, m, s, g in zip(weights, mean, square, slopes):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        return cls(languages, weights[0], weights[1:-2], weights[-2], weights[-1])

    def tables(self) -> list[list[np.ndarray]]:
        """For each width and place in the filter, what a byte there adds to every filter."""
        return [[self.embedding @ kernel[j * EMBEDDING:(j + 1) * EMBEDDING] for j in range(width)]
                for width, kernel in zip(WIDTHS, self.filters)]

    def posteriors(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), dtype=np.float32)
        for at in range(0, len(windows), 128):
            text, pooled = windows[at:at + 128], []
            for width, places in zip(WIDTHS, tables):
                n = WINDOW - width + 1
                values = places[0][text[:, :n]]
                for j in range(1, width):
                    values += places[j][text[:, j:n + j]]
                pooled.append(values.max(axis=1))
            out[at:at + 128] = _softmax(np.concatenate(pooled, axis=1) @ self.output + self.bias)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows at even distances over each whole text."""
    for batch in batches:
        for first, data, offsets in slices(batch.column(1)):
            cut, row, _ = windows_of(data, offsets)
            counts = np.bincount(row, minlength=len(offsets) - 1)
            number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            step = np.maximum(1, -(-counts // WINDOWS_PER_DOCUMENT))
            keep = number % step[row] == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first + row[keep])), pa.array([x.tobytes() for x in cut[keep]], pa.binary())],
                names=["lang", "piece"])


def train_languages(labelled: DataFrame) -> ByteNetwork | None:
    """Train on rows of (doc_id, text, lang); rows without text or language are left out.

    The sample holds about ``DOCUMENTS_PER_LANGUAGE`` documents of each language, chosen by a hash of
    their id.  Returns None where there is nothing to learn from.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    chance = F.create_map(*(F.lit(x) for lang, n in sorted(counts.items())
                            for x in (lang, min(1.0, DOCUMENTS_PER_LANGUAGE / n))))[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance * (1 << 20))
    rows = chosen.select("lang", "text").mapInArrow(_sampled_windows, "lang string, piece binary").collect()
    languages = sorted(counts)
    number = {x: i for i, x in enumerate(languages)}
    rows.sort()
    windows = np.frombuffer(b"".join(r.piece for r in rows), dtype=np.uint8).reshape(-1, WINDOW)
    return ByteNetwork.train(windows, np.array([number[r.lang] for r in rows]), languages)


def _predicted(batches: Iterator[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    tables = network.tables()
    for batch in batches:
        for first, data, offsets in slices(batch.column(1)):
            cut, row, length = windows_of(data, offsets)
            total = np.zeros((len(offsets) - 1, len(network.languages)))
            np.add.at(total, row, network.posteriors(cut, tables) * length[:, None])
            total /= np.maximum(1, np.diff(offsets))[:, None]
            best = total.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(first, len(best)) for c in batch.columns),
                 pa.array([network.languages[i] for i in best], pa.string()),
                 pa.array(total[np.arange(len(best)), best].clip(0, 1))],
                names=[*batch.schema.names, "lang_pred", "score"])


def identify_languages(docs: DataFrame, network: ByteNetwork | None, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, text, the columns of ``keep``, lang_pred and score (0 to 1) of every row of ``docs``.

    Text that is null or has no letter is ``und`` with score 0, as is all text without a network.  Columns
    of ``docs`` that are not asked for are ignored, whatever their names.
    """
    docs = docs.select("doc_id", "text", *keep)
    if network is None:
        return docs.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    result = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    found = docs.mapInArrow(lambda batches: _predicted(batches, network), result)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.select(*docs.columns, F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(lettered, F.col("score")).otherwise(0.0).alias("score"))


def fold(column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of the id as text, modulo the number of folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    network = train_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
