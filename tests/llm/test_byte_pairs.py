import hashlib
import os
import random

import numpy as np
import pytest

from bobbin.llm.byte_pairs import cut, encode_texts, encoding, token_digests

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PARTS = ["a", "b", " ", "  ", "\n", "'s", "'re", "'", "1", "23", "!", "?!", "é", "字", "　", "\x85", "\x1c", "🙂", "don't",
         " we'll", "...", "<|endoftext|>"]


def digests(rows):
    """Each text encoded as a whole; its ids must decode to the text itself."""
    out = []
    for doc_id, text in rows:
        ids = encoding(RANK_FILE).encode_ordinary(text or "")
        out.append((doc_id, len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                    hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunk,overlap", [(64, 8), (300, 40), (1 << 16, 256)])
def test_pieces_give_the_ids_of_whole_texts(spark, chunk, overlap):
    draw = random.Random(3)
    rows = [(i, "".join(draw.choices(PARTS, k=draw.choice([0, 1, 5, 50, 500, 2000])))) for i in range(150)]
    rows += [(900, "a" * 5000 + " b " + "!" * 3000 + "x"), (901, None), (902, " " * 4000 + "x" + " " * 500), (902, "other " * 300),
             (903, "same text " * 200), (903, "same text " * 200), (None, "no id " * 100), (904, "字" * 3000)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, ids string, part int")
    got = token_digests(encode_texts(docs, RANK_FILE, chunk, overlap), RANK_FILE)
    assert sorted(map(tuple, got.collect()), key=repr) == digests(rows)


def test_chunks_of_a_text_without_borders_do_not_pile_up():
    spans = cut("a" * 100_000 + " b" * 500, 100, 10)
    assert spans[0][0] == 0 and spans[-1][1] == 101_000
    assert sum(end - start for start, end in spans) < 2 * 101_000


def test_no_texts_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_digests(encode_texts(docs, RANK_FILE), RANK_FILE).collect() == []
