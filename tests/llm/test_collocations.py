import re
from collections import Counter, defaultdict

import pytest

from bobbin.llm.collocations import mine_collocations, score_collocations

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def collocations(rows, least, best):
    """Every phrase of two to five words counted and scored one by one."""
    counts, n, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        several = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in several.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= several[p[i:j]]}
        scored = []
        for p, a in several.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


# Made up for the test: repeated phrases, signs, line breaks, tabs, capitals, long and empty texts.
ROWS = [
    ("Red wine and old cheese. Red wine,\tred  wine and old cheese!", "en"), ("red wine and old\ncheese red wine", "en"),
    ("red wine and old cheese red wine and old cheese " * 300, "en"), ("red wine and old cheese " * 7, "de"), (None, "en"),
    ("", None), (" ,. \t", "en"), ("rot rot rot rot rot rot Ärger rot Ärger", None), ("rot Ärger " * 40, "und"), ("one", "en"),
] + [("the cat sat on the mat; the dog sat on the log", "en")] * 6 + [("x " * 500, "fr")]


@pytest.mark.parametrize("chunk_words,buckets", [(1, 1 << 20), (3, 1 << 20), (64, 7)])
def test_phrases_equal_a_count_one_by_one(spark, chunk_words, buckets):
    docs = spark.createDataFrame([(*row, 1, "a") for row in ROWS], "text string, lang string, n long, phrase string")
    got = mine_collocations(docs, least=4, best=9, chunk_words=chunk_words, buckets=buckets)
    assert sorted(map(tuple, got.collect())) == collocations(ROWS, 4, 9)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 7_000_000_000, 7_100_000_001, 7_200_000_003, 9_000_000_000_007
    phrases = spark.createDataFrame([("en", "a b", 2, a), ("en", "a", 1, l), ("en", "b", 1, r)],
                                    "lang string, phrase string, size int, n long")
    row = score_collocations(phrases, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert tuple(row) == ("en", 1, "a b", a, l, r, n, 1000 * a * n // (l * r))


def test_no_texts_give_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
