"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.llm.language_id import UNDETERMINED, identify_languages, train_languages
from bobbin.llm.mixing import mixing_rates
from bobbin.llm.near_duplicates import near_duplicates
from bobbin.llm.packing import pack_tokens
from bobbin.llm.passages import remove_repeated_passages
from bobbin.session import run_folder
from bobbin.sources.tables import read_table, write_and_reload

# Below this score a text is in none of the languages that the table teaches.
LEAST_LANGUAGE_SCORE = 0.4


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id, text and the other columns as one, so that their names never meet those an operator adds."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("rest"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no known language; fill in missing languages.

    Where no document has a language, all texts with letters stay.
    """
    network = train_languages(docs.select("doc_id", "text", "lang"))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(_apart(docs), network, keep=["rest"])
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.select(*(F.coalesce("rest.lang", "lang_pred").alias("lang") if c == "lang" else c if c in ("doc_id", "text")
                          else F.col(f"rest.`{c}`") for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has; documents with nothing left go."""
    left = remove_repeated_passages(_apart(docs), keep=["rest"]).where("n_words > n_removed")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return left.select(*(n_chars if c == "n_chars" else c if c in ("doc_id", "text") else F.col(f"rest.`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents at rates that bring the sources to flatter weights."""
    rates = mixing_rates(docs, "source").select("doc_id", "copies")
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("document")).join(rates, "doc_id")
    return whole.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of token ids."""
    return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` and return the packed sequences."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
