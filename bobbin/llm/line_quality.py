"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Every expression is a built-in of Spark SQL and works within one row, so the job is a single scan
without a shuffle, whatever the skew of sources or lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.sources.tables import read_table

WHITE_SPACE = r"[ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST_PERCENT = 50

# Phrases of page furniture; a short line that holds one is dropped.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "lorem ipsum", "sign up for our newsletter",
    "click here", "share this", "skip to content", "log in", "read more",
)
BOILERPLATE_MAX_WORDS = 15


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE + "+"), "")


def bad_line(line: Column) -> Column:
    """Whether a line breaks a punctuation, navigation or boilerplate rule.

    * punctuation: more than one exclamation mark for every two words (and three at least), or
      twenty words and more without any sentence mark;
    * navigation: symbols or separators for a third of the words (and three at least);
    * boilerplate: a short line with one of the phrases of ``BOILERPLATE``.
    """
    n_words = F.regexp_count(line, F.lit(r"\S+"))
    shouting = F.regexp_count(line, F.lit("!"))
    symbols = F.regexp_count(line, F.lit(r"[#*$%&|<>»•·]"))
    phrase = F.lower(line).rlike("|".join(BOILERPLATE))
    return ((line.rlike("![^!]*![^!]*!") & (shouting * 2 > n_words))
            | (~line.rlike("[.,;:!?…。]") & (n_words >= 20))
            | (line.rlike("(?:[#*$%&|<>»•·][^#*$%&|<>»•·]*){3}") & (symbols * 3 >= n_words))
            | (phrase & (n_words <= BOILERPLATE_MAX_WORDS)))


def line_quality(docs: DataFrame) -> DataFrame:
    """Judge every whole document of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    n_clean_words and clean_text (the text without its bad lines).  Null and empty texts have no
    words and are rejected; repeated rows are judged one by one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Columns that the next step uses more than once stay computed once.
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", words_of(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    word = lambda i, k: F.get("words", i + k)
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*(word(i, k) for k in range(WINDOW))))).otherwise(F.array().cast("array<bigint>"))
    worded = F.filter("lines", lambda x: x.rlike("[^ \\t-\\r]"))
    found = found.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), windows.alias("windows"),
        worded.alias("worded"), "lines", F.filter("lines", bad_line).alias("bad_lines"))
    # Equal windows lie side by side once sorted; few documents have any.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    found = found.withColumn("placed", F.when(repeats, placed))
    hash_at = lambda k: F.get("placed", k)["h"]
    twice = F.filter("placed", lambda p, k: (
        F.coalesce(hash_at(k - 1) == p["h"], F.lit(False)) | F.coalesce(hash_at(k + 1) == p["h"], F.lit(False))))
    found = found.withColumn("repeated", F.sort_array(F.transform(twice, lambda p: p["i"])))
    covered = F.aggregate(
        F.transform("repeated", lambda x, k: F.when(k == 0, WINDOW).otherwise(
            F.least(F.lit(WINDOW), x - F.get("repeated", k - 1)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select(
        "doc_id", "n_words",
        (F.length("text") - F.regexp_count("text", F.lit(WHITE_SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda x: ~F.array_contains("bad_lines", x)), "\n").alias("clean_text"),
        (F.col("n_words") - F.size(words_of(F.array_join("bad_lines", "\n")))).alias("n_clean_words"),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                 | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
                 ).withColumn("kept", ~F.col("base_failed")
                              & ((F.col("n_words") - F.col("n_clean_words")) * 100
                                 <= F.col("n_words") * MAX_LOST_PERCENT))


def line_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures and verdict of every document."""
    return line_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_clean_words")
