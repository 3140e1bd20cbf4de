"""Toxicity scores from gradient-boosted trees over a few dense features of the text.

The features are rates: insulting words, insults close to the second person, capitals, punctuation and
disguised spelling.  They are counted on byte arrays in the tasks; Spark's own learners fit the
trees and the isotonic calibration on a table of features, never on texts.

A fixed list of insults knows few languages, so a second lexicon is learned: the words that far more toxic texts than
others hold.  Many languages inflect a word into dozens of forms that are each too rare to learn, so it also holds the
beginnings that such forms share.  Documents are dealt into folds, and each is read with the words learned from the other
folds, so that a word never counts because of the text's own label.

Toxic texts that quote one passage share all its words.  A word therefore counts once for each word that follows it: those
of a passage are always followed by the same one, an insult is followed by many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobbin.llm.arrow_text import slices, split_words, word_hashes
from bobbin.llm.language_id import fold
from bobbin.llm.near_duplicates import near_duplicates
from bobbin.session import run_folder
from bobbin.sources.tables import read_table, write_and_reload

# Insults in four languages.
INSULTS = """
arsehole asshole bastard bitch clown coward creep cretin degenerate disgusting dumb dumbass fool freak
garbage idiot idiotic imbecile jerk loser lunatic maggot moron moronic nasty parasite pathetic pervert pig
psycho repulsive retard scum shithead slut stupid subhuman trash ugly vermin vile whore worthless wretch
abschaum arschloch drecksack dummkopf hurensohn idioten missgeburt schlampe trottel versager widerlich
abruti batard connard connasse cretine debile imbecile minable ordure pourriture salaud salope
asqueroso basura cabron escoria estupido gilipollas idiota imbecil inutil patetico perdedor puta
""".split()
SECOND_PERSON = "you your yours yourself youre u ur du dich dir dein deine tu toi ton ta te vous votre ti tus usted".split()
# An insult counts as close to the second person within so many words.
NEAR = 5

# Labelled texts that words and trees are learned from, at most.
LABELLED = 200_000
FOLDS = 5
# A learned word stands in so many toxic texts at least, and the words of a fold are at most so many.
LEAST_TEXTS = 3
LEARNED_WORDS = 1000
# Bytes of the beginnings that are learned beside whole words.
STEMS = (4, 5, 6)
# How many standard errors a word's log odds lie above even odds at least.
CLEARLY = 3.0
# How many times as large a share of toxic texts as of others holds a learned word at least; common words lie slightly
# above even odds in some languages and would drown the others.
FAR_MORE = 8.0

FEATURES = ("learned", "learned_share", "insults", "disguised", "aimed", "repeated", "capitals", "exclamations", "questions", "punctuation",
            "digits", "symbols", "words")

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER, _DIGITS, _PUNCTUATION, _SYMBOLS = (np.isin(np.arange(256), list(x)) for x in (
    range(65, 91), range(48, 58), b".,;:!?'\"()-", b"#*$%&|<>@_~^=+"))
# Digits and signs that stand for letters in disguised words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(b"013457@$")] = list(b"oieastas")
_PADDING = np.isin(np.arange(256), list(b".*_-"))


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    starts, ends, _ = split_words(data, np.array([0, len(data)]))
    return np.unique(word_hashes(data, starts, ends))


def _hits(data: np.ndarray, offsets: np.ndarray, insults: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words made of letters and digits, which are insults, and each row's first word."""
    text = np.where(_LETTERS[data], data, np.uint8(32))
    starts, ends, first = split_words(text, offsets)
    hashes = word_hashes(text, starts, ends, lower=True)
    return hashes, np.isin(hashes, insults), first


def _forms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginnings, one row per kind; which words are long enough; each row's first word."""
    text = np.where(_LETTERS[data], data, np.uint8(32))
    starts, ends, first = split_words(text, offsets)
    stops = np.stack([ends, *(np.minimum(starts + size, ends) for size in STEMS)])
    hashes = word_hashes(text, np.tile(starts, len(stops)), stops.ravel(), lower=True).reshape(stops.shape)
    sizes = np.array([0, *STEMS])[:, None]
    return hashes + sizes.astype(np.uint64), ends - starts >= sizes, first


def _sums(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[borders])


def text_features(data: np.ndarray, offsets: np.ndarray, insults: np.ndarray, persons: np.ndarray,
                  folds: np.ndarray, learned: list[np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; ``learned`` has the words for each fold."""
    hashes, bad, first = _hits(data, offsets, insults)
    n_words = np.diff(first)
    plain = _sums(bad, first)
    _, swapped, swapped_first = _hits(_PLAIN[data], offsets, insults)
    keep = ~_PADDING[data]
    joined_offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    _, joined, joined_first = _hits(_PLAIN[data[keep]], joined_offsets, insults)
    found = np.maximum(_sums(swapped, swapped_first), _sums(joined, joined_first))
    person = np.concatenate([[0], np.cumsum(np.isin(hashes, persons))])
    row = np.repeat(np.arange(len(n_words)), n_words)
    at = np.arange(len(hashes))
    low, high = np.maximum(at - NEAR, first[:-1][row]), np.minimum(at + NEAR + 1, first[1:][row])
    aimed = _sums(bad & (person[high] > person[low]), first)
    size = np.maximum(1, np.diff(offsets))
    letters = np.maximum(1, _sums(_LETTERS[data], offsets))
    per_word = 100 / np.maximum(1, n_words)
    forms, _, _ = _forms(data, offsets)
    marked = np.zeros(len(hashes), dtype=bool)
    for fold, words in enumerate(learned):
        own = folds[row] == fold
        marked[own] = np.isin(forms[:, own], words).any(axis=0)
    marks = _sums(marked, first)
    return np.column_stack([
        np.minimum(marks, 10), marks * per_word,
        plain * per_word, np.maximum(0, found - plain) * per_word, aimed * per_word, np.minimum(plain + aimed, 10),
        _sums(_UPPER[data], offsets) / letters,
        _sums(data == 33, offsets) * per_word, _sums(data == 63, offsets) * per_word,
        _sums(_PUNCTUATION[data], offsets) / size, _sums(_DIGITS[data], offsets) / size,
        _sums(_SYMBOLS[data], offsets) / size, np.log1p(n_words)])


def _features(batches: Iterator[pa.RecordBatch], learned: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    insults, persons = _hashes_of(INSULTS), _hashes_of(SECOND_PERSON)
    for batch in batches:
        folds = batch.column(2).to_numpy()
        for first, data, offsets in slices(batch.column(1)):
            rows = text_features(data, offsets, insults, persons, folds[first:first + len(offsets) - 1], learned)
            ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(rows)), pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))],
                names=["doc_id", "features"])


def _word_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of each fold hold each word or beginning, as sums of a slice.

    ``next`` has a bit for each of 64 classes of words that follow it in toxic texts.
    """
    for batch in batches:
        folds, labels = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        for at, data, offsets in slices(batch.column(0)):
            forms, whole, first = _forms(data, offsets)
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            follows = np.append(forms[0, 1:], np.uint64(0))[:len(row)]
            follows[first[1:][np.diff(first) > 0] - 1] = 0
            bits = np.where(labels[at + row] == 1, np.uint64(1) << (follows >> np.uint64(58)), np.uint64(0))
            hashes, row, bits = forms[whole], *(np.broadcast_to(x, forms.shape)[whole] for x in (row, bits))
            order = np.lexsort((row, hashes, folds[at + row]))
            hashes, row, bits = hashes[order], at + row[order], bits[order]
            changed = (hashes[1:] != hashes[:-1]) | (folds[row[1:]] != folds[row[:-1]])
            words = np.flatnonzero(np.append(True, changed)[:len(row)])
            new = np.append(True, changed | (row[1:] != row[:-1]))[:len(row)]
            toxic, texts, bits = (f.reduceat(x, words) if len(words) else np.zeros(0, dtype=x.dtype) for f, x in (
                (np.add, (new & (labels[row] == 1)).astype(np.int64)), (np.add, new.astype(np.int64)), (np.bitwise_or, bits)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[words].view(np.int64)), pa.array(folds[row[words]]), pa.array(toxic), pa.array(texts - toxic),
                 pa.array(bits.view(np.int64))], names=["word", "fold", "toxic", "other", "next"])


def _fold_of_text() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(FOLDS)).cast("int")


def labelled_sample(labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """At most ``most`` rows of ``labels`` (doc_id, label), spread over all of them; null labels are left out."""
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    share = most / max(1, labels.count())
    return labels if share >= 1 else labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(most)


def learn_words(docs: DataFrame, sample: DataFrame) -> list[np.ndarray]:
    """For each fold, hashes of the words and beginnings that mark toxic texts among the labelled texts of the other folds.

    Of toxic texts that are near copies one counts, since all words of a text copied often would seem to mark it.
    """
    toxic = docs.join(F.broadcast(sample.where("label = 1")), "doc_id", "left_semi")
    copies = near_duplicates(toxic).where("NOT kept").select("doc_id")
    once = write_and_reload(sample.join(copies, "doc_id", "left_anti"), run_folder(docs.sparkSession, "toxicity_words"))
    texts = docs.join(F.broadcast(once), "doc_id").select("text", _fold_of_text().alias("fold"), "label")
    counts = texts.mapInArrow(_word_texts, "word long, fold int, toxic long, other long, next long").groupBy("word").agg(
        *(F.sum(F.when(F.col("fold") == f, F.col(c))).alias(f"{c}{f}") for f in range(FOLDS) for c in ("toxic", "other")),
        *(F.bit_or(F.when(F.col("fold") != f, F.col("next"))).alias(f"next{f}") for f in range(FOLDS)),
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= LEAST_TEXTS)
    sizes = {(r.fold, r.label): r["count"] for r in texts.groupBy("fold", "label").count().collect()}
    left = {}
    for f in range(FOLDS):
        toxic, other = (F.col(c) - F.coalesce(f"{c}{f}", F.lit(0)) for c in ("toxic", "other"))
        all_toxic, all_other = (1 + sum(n for (fold, label), n in sizes.items() if fold != f and (label == 1) == kind)
                                for kind in (True, False))
        # How many different words follow, from the share of classes met; null, which limits nothing, where all are.
        toxic = F.least(toxic, -64 * F.log(1 - F.bit_count(f"next{f}") / 64))
        odds = F.log((toxic + 0.5) / all_toxic) - F.log((other + 0.5) / all_other)
        left[f"left{f}"] = F.when((toxic >= LEAST_TEXTS) & (odds >= F.log(F.lit(FAR_MORE))),
                                  odds / F.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5)))
    scored = counts.select("word", F.explode(F.array(*(
        F.struct(F.lit(f).alias("fold"), left[f"left{f}"].alias("clear")) for f in range(FOLDS)))).alias("x")).select("word", "x.*")
    best = Window.partitionBy("fold").orderBy(F.desc("clear"), "word")
    found = scored.where(F.col("clear") >= CLEARLY).withColumn("place", F.row_number().over(best)).where(
        F.col("place") <= LEARNED_WORDS).select("fold", "word").toArrow()
    folds, words = found["fold"].to_numpy(), found["word"].to_numpy().view(np.uint64)
    return [np.sort(words[folds == f]) for f in range(FOLDS)]


def toxicity_features(docs: DataFrame, learned: list[np.ndarray] | None = None) -> DataFrame:
    """doc_id and a feature vector for every whole text; null text is empty."""
    learned = learned or [np.zeros(0, dtype=np.uint64)] * FOLDS
    rows = docs.select("doc_id", "text", _fold_of_text().alias("fold")).mapInArrow(
        lambda batches: _features(batches, learned), "doc_id long, features array<double>")
    return rows.select("doc_id", array_to_vector("features").alias("features"))


def train_toxicity(labelled: DataFrame) -> tuple[GBTClassificationModel, IsotonicRegressionModel] | None:
    """Fit trees on four fifths of ``labelled`` (doc_id, features, label) and calibrate on the rest.

    Returns None unless both parts hold both labels.
    """
    labelled = labelled.where(F.col("label").isNotNull()).select(
        "features", F.col("label").cast("double").alias("label"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")).cache()
    kinds = {(r.calibrates, r.label) for r in labelled.select("calibrates", "label").distinct().collect()}
    if len(kinds) < 4:
        return None
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=11).fit(labelled.where(~F.col("calibrates")))
    rest = trees.transform(labelled.where("calibrates")).select(_tree_score().alias("features"), "label")
    calibration = IsotonicRegression().fit(rest)
    labelled.unpersist()
    return trees, calibration


def _tree_score():
    return vector_to_array("probability")[1]


def score_toxicity(features: DataFrame, model: tuple[GBTClassificationModel, IsotonicRegressionModel] | None) -> DataFrame:
    """doc_id and score, 0 to 1, higher where label 1 is likelier; 0 for all without a model.

    The calibrated probability is a step function; a hundredth of the trees' own score keeps rows on one
    step in order.
    """
    if model is None:
        return features.select("doc_id", F.lit(0.0).alias("score"))
    trees, calibration = model
    scored = trees.transform(features).select("doc_id", _tree_score().alias("tree_score"))
    calibrated = calibration.setFeaturesCol("tree_score").transform(scored)
    return calibrated.select("doc_id", F.least(F.lit(1.0), F.greatest(
        F.lit(0.0), F.col("prediction") * 0.99 + F.col("tree_score") * 0.01)).alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs, held_out = read_table(spark, sf_dir, "documents"), fold("doc_id", 5) == 0
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    sample = write_and_reload(labelled_sample(labels), run_folder(spark, "toxicity_labels"))
    features = write_and_reload(toxicity_features(docs, learn_words(docs.select("doc_id", "text"), sample)),
                                run_folder(spark, "toxicity_features"))
    model = train_toxicity(features.join(F.broadcast(sample), "doc_id"))
    return score_toxicity(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
