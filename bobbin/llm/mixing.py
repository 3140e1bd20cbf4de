"""Document rates that bring a corpus to target weights of its sources, or of any other domains.

A text can belong to several domains at once.  A classifier learned from labelled rows gives each document's share in
every domain, of which most goes to the domain it states, if any.  Projected-gradient least squares then fits one
nonnegative rate per document so that the expected tokens of each domain meet their targets.  Everything is built-in
DataFrame work: a step of the fit is one aggregation to a handful of totals.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.llm.line_quality import words_of
from bobbin.session import run_folder
from bobbin.sources.tables import read_table, write_and_reload

# Bounds of the classifier: labelled documents expected for each domain, and words in its table.
DOCUMENTS_PER_DOMAIN = 400
VOCABULARY = 2000
# A text counts as at most so many words, since words of one text do not speak independently.
EVIDENCE = 20
# The part of a document that goes to the domain it states; its text decides on the rest.
STATED = 0.9
# Default targets flatten the domains' own sizes by this power.
FLATTENING = 0.7
# The corpus may grow to so many times its size, so that no text has to go.
GROWTH = 4.0
STEPS = 60
STEPS_BETWEEN_WRITES = 6
TOLERANCE = 1e-3


def _total(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def learn_domains(labelled: DataFrame) -> tuple[dict[str, float], DataFrame] | None:
    """The log-probability of each domain, and the table (word, weights) of each word's log-probability in every domain.

    ``labelled`` has doc_id, text and domain; rows without a domain teach nothing.  The sample is chosen by a hash of
    the id.  Returns None without any labelled row.
    """
    labelled = labelled.where(F.col("domain").isNotNull() & F.col("text").isNotNull())
    counts = {r.domain: r.n for r in labelled.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    domains = {d: math.log(counts[d] / sum(counts.values())) for d in sorted(counts)}
    chance = F.create_map(*(F.lit(x) for d in domains for x in (d, min(1.0, DOCUMENTS_PER_DOMAIN / counts[d]))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance[F.col("domain")] * (1 << 20))
    words = sample.select("domain", F.explode(F.array_distinct(words_of(F.lower("text")))).alias("word"))
    seen = words.groupBy("word").agg(F.count("*").alias("n"), *(
        F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)))
    seen = write_and_reload(seen.orderBy(F.desc("n"), "word").limit(VOCABULARY), run_folder(labelled.sparkSession, "vocabulary"))
    totals = seen.agg(*(F.sum(f"n{i}") for i in range(len(domains)))).first()
    return domains, seen.select("word", F.array(*(
        F.log((F.col(f"n{i}") + 0.5) / ((totals[i] or 0) + 0.5 * VOCABULARY)) for i in range(len(domains)))).alias("weights"))


def domain_shares(docs: DataFrame, domains: dict[str, float], vocabulary: DataFrame) -> DataFrame:
    """doc_id, n_tokens (words and an end mark) and p0, p1, ... : each document's share in every domain.

    The distinct words of a document meet the small word table where they are and are summed there, so only one row per
    document is shuffled.
    """
    k = range(len(domains))
    words = docs.select("doc_id", F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).alias("stated"),
                        words_of(F.lower(F.coalesce("text", F.lit("")))).alias("words"))
    words = words.select("doc_id", "stated", (F.size("words") + 1).alias("n_tokens"),
                         F.explode_outer(F.array_distinct("words")).alias("word"))
    sums = words.join(F.broadcast(vocabulary), "word", "left").groupBy("doc_id").agg(
        F.max("n_tokens").cast("double").alias("n_tokens"), F.coalesce(F.max("stated"), F.lit(0)).alias("stated"),
        F.count("weights").alias("known"), *(F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)).alias(f"s{i}") for i in k))
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest("known", F.lit(1)))
    tempered = sums.withColumn("weight", weight).select("doc_id", "n_tokens", "stated", *(
        (F.col(f"s{i}") * F.col("weight") + prior).alias(f"s{i}") for i, prior in enumerate(domains.values())))
    top = F.greatest(*(F.col(f"s{i}") for i in k)) if len(domains) > 1 else F.col("s0")
    raised = tempered.withColumn("top", top).select("doc_id", "n_tokens", "stated", *(
        F.exp(F.col(f"s{i}") - F.col("top")).alias(f"e{i}") for i in k))
    by_text = F.when(F.col("stated") > 0, 1 - STATED).otherwise(1.0) / _total([F.col(f"e{i}") for i in k])
    return raised.withColumn("by_text", by_text).select("doc_id", "n_tokens", *(
        (F.col(f"e{i}") * F.col("by_text") + F.when(F.col("stated") == i + 1, STATED).otherwise(0.0)).alias(f"p{i}") for i in k))


def fit_rates(shares: DataFrame, domains: dict[str, float], targets: dict[str, float] | None = None) -> DataFrame:
    """``shares`` with the fitted ``rate`` of each row.

    The rates start at 1 and follow the gradient of the squared gaps between domain totals and targets, each gap
    measured against its domain's size, and are cut at 0.  In the end all are raised alike until the smallest is 1, so that
    no text is dropped, or until the corpus has grown by ``GROWTH``.  Domains without any text cannot be reached and are left out.
    """
    k = range(len(domains))
    rated = shares.withColumn("rate", F.lit(1.0))
    tokens = lambda: [n or 0.0 for n in rated.withColumn("kept", F.col("rate") * F.col("n_tokens")).agg(
        *(F.sum(F.col("kept") * F.col(f"p{i}")) for i in k)).first()]
    sizes = now = tokens()
    weights = [(targets.get(d, 0.0) if targets else n ** FLATTENING) if n > 0 else 0.0 for d, n in zip(domains, sizes)]
    if not sum(weights):
        return rated
    goals = [w / sum(weights) * sum(sizes) for w in weights]
    for step in range(1, STEPS + 1):
        gaps = [(a - b) / n if n > 0 else 0.0 for a, b, n in zip(now, goals, sizes)]
        if max(map(abs, gaps)) < TOLERANCE:
            break
        rated = rated.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - _total([F.col(f"p{i}") * gaps[i] for i in k])))
        if step % STEPS_BETWEEN_WRITES == 0:  # keeps the expression short
            rated = write_and_reload(rated, run_folder(shares.sparkSession, "rates"))
        now = tokens()
    least = rated.agg(F.min("rate")).first()[0]
    return rated.withColumn("rate", F.round(F.col("rate") * min(GROWTH, 1 / max(least, 1 / GROWTH)), 9))


def mixing_rates(docs: DataFrame, domain: str, targets: dict[str, float] | None = None) -> DataFrame:
    """doc_id, n_tokens, domains (map of shares), rate and copies for each document id of ``docs``.

    ``docs`` has doc_id, text and the column named by ``domain``, which may be null; ``targets`` gives domain weights, by
    default a flattened form of the present ones.  ``copies`` is the rate rounded up or down by a hash of the id, so that
    its mean is the rate.  Without labelled rows every document keeps rate 1.  Rows with one id share one rate.
    """
    docs = docs.select("doc_id", "text", F.col(domain).cast("string").alias("domain"))
    learned = learn_domains(docs)
    if learned is None:
        return docs.groupBy("doc_id").agg((F.max(F.size(words_of(F.coalesce("text", F.lit(""))))) + 1).cast("long").alias("n_tokens")).select(
            "*", F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    domains, vocabulary = learned
    shares = write_and_reload(domain_shares(docs, domains, vocabulary), run_folder(docs.sparkSession, "domain_shares"))
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return fit_rates(shares, domains, targets).select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"),
        F.create_map(*(x for i, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{i}")))).alias("domains"), "rate",
        (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"))


def document_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that flatten the sources of all documents."""
    return mixing_rates(read_table(spark, sf_dir, "documents"), "source")
