"""The corpus pipeline on a small table made up for the test, with columns whose names the stages use themselves."""

import random

import pytest

import corpus_pipeline

WORDS = {"aa": "the of and is was with from this that".split(), "bb": "der die und ist war mit von das nicht".split()}
EXTRA = "score string, n_words int, copies int, copy int, rest int, lang_pred string, n_removed int, kept_sha256 string"


def text_of(lang, seed, n=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "x", "ly", "en"]) + draw.choice(["", "a", "o"]) for _ in range(n))


@pytest.fixture(scope="module")
def base(spark, scratch):
    texts = [(i, text_of("aa" if i % 2 else "bb", i), "aa" if i % 2 else "bb") for i in range(80)]
    texts += [(80, texts[3][1], "aa"), (81, None, None), (82, "", "aa"), (83, "12 34", None), (84, text_of("aa", 84), None)]
    extra = ("s", 7, 7, 7, 7, "p", 7, "k")
    rows = [(i, text, lang, "web", len(text or ""), *extra) for i, text, lang in texts]
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}").write.parquet(
        scratch + "/pipeline/documents.parquet")
    return scratch + "/pipeline"


def test_stages_keep_all_columns_and_clean_texts(spark, base):
    docs = spark.read.parquet(base + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, base).cache()
        assert docs.columns == before.columns
        assert {(r.copy, r.score, r.rest) for r in docs.select("copy", "score", "rest").distinct().collect()} == {(7, "s", 7)}
    # The copy, the texts without letters and nothing else is gone.
    assert {r.doc_id for r in docs.collect()} == {*range(80), 84}
    assert docs.where("lang IS NULL").isEmpty()


def test_texts_stay_where_no_language_is_known(spark, base):
    docs = spark.read.parquet(base + "/documents.parquet").selectExpr("* EXCEPT (lang)", "CAST(NULL AS string) AS lang")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, base).collect()} == {*range(81), 84}


def test_whole_run(spark, base):
    sequences = corpus_pipeline.run(spark, base).collect()
    assert {i for s in sequences for i in s.doc_ids} == {*range(80), 84}
    assert all(len(s.ids) == s.n_tokens <= s.capacity for s in sequences)
