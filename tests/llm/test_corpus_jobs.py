"""Corpus jobs against plain restatements of their rules, on small texts that include odd rows.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from bobbin.llm import (
    byte_pairs, components, language_id, line_quality, mixing, near_duplicates, packing, passages, repeated_bytes, repeats,
    token_files, toxicity, vector_search,
)

SCHEMA = "doc_id long, text string, start int, n_words string"  # the last two clash with result columns


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long, shared = prose(1, 400), prose(2, 70)
    words = long.split()
    near = " ".join(words[:200] + ["changed"] + words[201:])
    texts = [None, "", " \n\t ", "one", long, long, near, prose(3, 60) + "\n" + shared + "\n" + prose(4, 60),
             "ü " + shared + " " + prose(5, 30), "na na " * 300, "a  b  c \n\n d<|endoftext|> 's", prose(6, 30000)]
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_token_files_hold_the_tokenizer_ids(spark, docs, no_docs, rows, scratch):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    token_files.write_token_files(docs, scratch + "/tokens", file)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, scratch + "/tokens").collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(spark, scratch + "/tokens").collect()}
    start = 0
    assert any(50256 in r.ids for r in found.values())  # one text names the end token
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        assert sums[i] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(no_docs, scratch + "/no_tokens", file)
    assert token_files.read_token_files(spark, scratch + "/no_tokens").count() == 0


@pytest.mark.parametrize("largest_shard", [500, 1])
def test_repeated_passages_and_bytes(docs, no_docs, rows, monkeypatch, largest_shard):
    import dataclasses
    for module, name in ((passages, "REPEATED_PASSAGES"), (repeated_bytes, "REPEATED_BYTES")):
        monkeypatch.setattr(module, name, dataclasses.replace(getattr(module, name), largest_shard=largest_shard))
    by_words = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    by_bytes = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    seen_words, seen_bytes = set(), set()
    for i, text in rows:
        words, data = words_of(text), (text or "").encode()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {j for k, w in enumerate(windows) if w in seen_words for j in range(k, k + 50)}
        seen_words.update(windows)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        r = by_words[i]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())
        cut = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen_bytes:
                cut[k:k + 100] = b"\1" * 100
            seen_bytes.add(data[k:k + 100])
        r = by_bytes[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(cut), sum(1 for x in bytes(cut).split(b"\0") if x))
        assert bytes(r.kept_bytes) == bytes(b for b, c in zip(data, cut) if not c)
    assert passages.remove_repeated_passages(no_docs).count() == repeated_bytes.remove_repeated_bytes(no_docs).count() == 0


def test_suffix_order_is_the_sorted_order():
    text = np.frombuffer(b"banana" b"ananas" b"band" b"an", dtype=np.uint8)
    ends = np.array([6, 12, 16, 18])
    starts, shared = repeated_bytes.suffix_order(text, ends, 10)
    suffix = lambda s: text[s:ends[np.searchsorted(ends, s, side="right")]].tobytes()
    found = [suffix(s) for s in starts]
    assert found == sorted(found) and len(found) == len(text)
    assert shared[1:].tolist() == [len(os.path.commonprefix([a, b])) for a, b in zip(found, found[1:])]


def test_near_duplicates(docs, no_docs, rows):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 85).collect()}
    for i, text in rows:
        words = words_of(text)
        size = len({tuple(words[k:k + 5]) for k in range(len(words) - 4)}) if len(words) >= 5 else int(bool(words))
        assert found[i].n_shingles == size
        assert found[i].component_id == (14 if i in (14, 15, 16) else i) and found[i].kept == (i not in (15, 16))
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_an_original_is_found_among_many_unlike_copies(spark):
    # Each copy changes words of its own, so copies are much less alike than each is to the original.
    original = prose(7, 300).split()
    rng, texts = random.Random(8), []
    for i in range(120):
        copy = list(original)
        for at in rng.sample(range(0, 300, 10), 4):
            copy[at] = f"new{i}x{at}"
        texts.append((i + 1, " ".join(copy)))
    docs = spark.createDataFrame([*texts, (1000, " ".join(original))], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs, 85).select("component_id").distinct().count() == 1


def test_true_pairs_are_found_in_a_large_template_family(spark, monkeypatch):
    # The texts share a template that is not among them, and most are less alike than the threshold.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 300)
    template, rng, texts = prose(11, 600).split(), random.Random(12), []
    for i in range(600):
        copy = list(template)
        for at in rng.sample(range(5, 595), 6):
            copy[at] = f"new{i}x{at}"
        texts.append(copy)
    for i in range(100):  # partners that keep most of a text's own words
        copy = list(texts[i])
        for at in rng.sample(range(5, 595), 9):
            copy[at] = f"more{i}x{at}"
        texts.append(copy)
    rng.shuffle(texts)
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if 100 * shared >= 85 * (len(a) + len(sets[j]) - shared) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert 100 < len(set(component)) < 600
    assert found == dict(enumerate(component))


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_pairs_at_the_threshold_pass_the_estimate(percent):
    # Unlike sets agree on two bits of a hash in a quarter of the cases.
    agreeing = np.random.default_rng(13).binomial(128, percent / 100 + (1 - percent / 100) / 4, 1_000_000)
    least = near_duplicates.least_estimate(percent)
    assert 1 - (128 - agreeing.min()) / 128 * 4 / 3 >= least > percent / 100 - 0.4


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 200 + i) for i in range(50)] + [(7, 3), (5, 5)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 1) for i in range(2, 41)} | {(200 + i, 100) for i in range(50)}


def test_line_quality(spark, docs, no_docs):
    found = {r.doc_id: r for r in line_quality.line_quality(docs).collect()}
    assert [found[i].n_words for i in (10, 11, 12, 13, 14)] == [0, 0, 0, 1, 400]
    assert not found[10].kept and found[19].base_failed and found[19].n_repeat_words == 600
    clean = "A plain sentence with quite a few words in it."
    text = "\n".join([clean, "home | shop | cart | help", clean, clean[2:]])
    r = line_quality.line_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r.n_dup_lines, r.n_symbols, r.clean_text) == (1, 3, "\n".join([clean, clean, clean[2:]]))
    assert line_quality.line_quality(no_docs).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)], "x") for i in range(300)]
    vectors[7] = (7, vectors[6][1], "x")
    odd = [(300, None, "x"), (301, [1.0, None], "x"), (302, [float("nan")] * 8, "x"), (350, [1.0, 2.0], "x"), (303, [], "x")]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, rank string")
    found = [tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    whole = np.floor(256 * np.array([v for _, v, _ in vectors])).astype(np.int64)
    wanted = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:5]
        wanted += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert found == wanted
    assert vector_search.top_k(table.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_the_lists_rule_out_most_vectors():
    vectors = np.floor(256 * np.random.default_rng(2).normal(size=(2000, 64)))
    queries, own = vectors[::50], np.arange(2000)[:, None] == np.arange(0, 2000, 50)
    left = vector_search.still_open(vectors, queries, own, 5)
    scores = np.where(own, -np.inf, vectors @ queries.T)
    assert left.mean() <= vector_search.OPEN_SHARE
    assert np.take_along_axis(left, np.argsort(-scores, axis=0)[:5], axis=0).all()


def test_packing_keeps_every_token_once(docs, no_docs, rows):
    pieces = packing.pack_sequences(docs).collect()
    lengths, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
        assert filled[p.sequence_id] <= p.capacity and p.capacity in packing.CAPACITIES
        lengths[p.doc_id] = lengths.get(p.doc_id, 0) + p.length
    assert lengths == {i: len((t or "").encode()) + 1 for i, t in rows}
    assert packing.pack_sequences(no_docs).count() == 0


def test_packed_sequences_hold_the_ids_of_whole_texts(spark, docs, no_docs, rows):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    twice = docs.union(docs.where("doc_id = 14")).union(docs.where("doc_id = 13").withColumn("doc_id", F.lit(None).cast("long")))
    packed = packing.pack_tokens(twice, rank_file, capacities=(64, 512, 4096)).collect()
    assert len({s.sequence_id for s in packed}) == len(packed)
    found = {}
    for s in packed:
        assert len(s.ids) == s.n_tokens == sum(s.lengths) and s.capacity == min(c for c in (64, 512, 4096) if c >= s.n_tokens)
        at = 0
        for doc_id, start, length in zip(s.doc_ids, s.starts, s.lengths):
            found.setdefault(doc_id, []).append((start, s.ids[at:at + length]))
            at += length
    assert len(found.pop(14)) == 2
    encoder = byte_pairs.encoding(rank_file)
    for doc_id, text in [*rows, (None, rows[3][1])]:
        if doc_id != 14:
            ids = [i for _, piece in sorted(found.pop(doc_id)) for i in piece]
            assert ids.pop() == 2 and encoder.decode(ids) == (text or "") and ids == encoder.encode_ordinary(text or "")
    assert not found and packing.pack_tokens(no_docs, rank_file).count() == 0


def test_runs_of_packed_tokens_number_their_sequences_apart():
    texts = [np.full(n, i, dtype=np.uint32) for i, n in enumerate([5, 300, 1, 700, 64, 64])]
    batches = list(packing._sequences([*range(6)], texts, 100, (64, 256)))
    ids = [i for b in batches for row in b.column(3).to_pylist() for i in row]
    assert sorted(ids) == sorted(i for t in texts for i in t.tolist())
    assert [i for b in batches for i in b.column(0).to_pylist()] == list(range(100, 100 + sum(b.num_rows for b in batches)))


def languages(spark, n=120):
    rng = random.Random(5)
    kinds = {"xx": ["ka", "to", "mi", "ru", "ne"], "yy": ["schl", "ung", "cht", "ei", "str"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(60)), k)
            for i in range(n) for k in [("xx", "xx", "xx", "yy")[i % 4]]]
    return spark.createDataFrame([*rows, (n, None, None), (n + 1, "123 !!", "xx"), (n + 2, "", "yy")],
                                 "doc_id long, text string, lang string")


def test_languages_are_told_apart(spark, no_docs):
    table = languages(spark)
    held_out = language_id.fold("doc_id", 4) == 2
    network = language_id.train_languages(table.where(~held_out))
    found = language_id.identify_languages(table, network, keep=["lang"]).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {120, 121, 122}
    plain = [r for r in found if r.doc_id < 120]
    assert sum(r.lang == r.lang_pred for r in plain) >= 118 and all(0 <= r.score <= 1 for r in found)
    none = language_id.train_languages(table.where("false"))
    assert none is None and language_id.identify_languages(table, none).where("lang_pred = 'und'").count() == 123


def test_mixing_meets_its_targets(spark):
    table = languages(spark)
    rated = mixing.mixing_rates(table, "lang", {"xx": 0.5, "yy": 0.5}).cache()
    totals = rated.select(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("domains")[d]) for d in ("xx", "yy"))).first()
    assert abs(totals[0] / totals[1] - 1) < 0.01
    assert rated.count() == 123 and rated.where("rate < 0 or abs(copies - rate) >= 1").count() == 0
    assert mixing.mixing_rates(table.where("lang is null"), "lang").first().copies == 1


def test_mixing_of_many_sources_equals_a_direct_solution(spark):
    sources = [f"s{i}" for i in range(12)]
    rng = random.Random(3)
    rows = [(i, prose(i + 2000, rng.randint(1, 80)), "s0" if i % 3 == 0 else rng.choice(sources)) for i in range(600)]
    rows += [(600, None, "s1"), (601, "", None), (602, prose(8, 20000), "s2"), (603, prose(9, 50), None), rows[5], rows[5]]
    table = spark.createDataFrame([(*r, 1.0, 2, 3) for r in rows], "doc_id long, text string, source string, rate double, copies int, p0 int")
    rated = mixing.mixing_rates(table, "source").orderBy("doc_id").collect()
    assert [r.doc_id for r in rated] == list(range(604))
    shares = np.array([[r.domains[s] for s in sources] for r in rated])
    tokens = np.array([r.n_tokens for r in rated], dtype=float)
    assert np.allclose(shares.sum(1), 1) and shares[0, 0] >= mixing.STATED
    stated = [r[2] for r in rows[:604] if r[1] is not None and r[2] is not None] + [rows[5][2]] * 2
    assert np.allclose(shares[601], [stated.count(s) / len(stated) for s in sources])  # no words, no source: as all documents
    sizes = tokens @ shares
    goals = sizes ** mixing.FLATTENING / (sizes ** mixing.FLATTENING).sum() * sizes.sum()
    direct = 1 - shares @ np.linalg.solve((shares * tokens[:, None]).T @ shares, sizes - goals)
    rates = np.array([r.rate for r in rated])
    assert direct.min() > 0 and np.allclose(rates, direct / direct.min(), rtol=0.01)
    assert rates.min() == 1 and all(r.copies >= 1 for r in rated)
    # A source without weight goes, as far as its documents belong to it.
    without = {r.doc_id: r.rate for r in mixing.mixing_rates(table, "source", {s: 1.0 for s in sources[1:]}).collect()}
    assert without[0] < 0.3 * without[1]


def test_toxicity_learns_insults(spark):
    rng = random.Random(9)
    rows = []
    for i in range(200):
        words = prose(i + 100, 40).split()
        if i % 2:
            for word in rng.choices(["idiot", "Moron!", "1diot", "s.c.u.m"], k=3):
                words.insert(rng.randrange(40), word)
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame([*rows, (200, None, None), (201, "", 0)], "doc_id long, text string, label int")
    features = toxicity.toxicity_features(table).cache()
    model = toxicity.train_toxicity(features.join(table.select("doc_id", "label"), "doc_id").where("doc_id < 150"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(features, model).collect()}
    assert len(scores) == 202 and all(0 <= s <= 1 for s in scores.values()) and scores[200] < 0.5
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(150, 200)) >= 48
    assert toxicity.train_toxicity(features.withColumn("label", F.lit(0))) is None


def test_toxic_words_of_a_language_without_a_list(spark):
    rng, rows = random.Random(4), []
    for i in range(400):
        words = prose(i + 500, 40).split()
        if i % 4 == 0:
            for word in rng.choices(["zurk", "plonder", "grimsel"], k=3):
                words.insert(rng.randrange(40), word)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    copied = rows[4][1] + " " + prose(9999, 30)
    rows += [(i, copied, 1) for i in range(400, 500)]  # the words of one text, copied often, mark nothing
    table = spark.createDataFrame([*rows, (500, None, None), (501, "", 0), (502, prose(7, 20000), 0)], "doc_id long, text string, label int")
    sample = toxicity.labelled_sample(table.where("doc_id < 300 OR doc_id >= 400"))
    learned = toxicity.learn_words(table.select("doc_id", "text"), sample)
    assert all(3 <= len(words) <= 10 for words in learned)
    features = toxicity.toxicity_features(table, learned).cache()
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(
        features, toxicity.train_toxicity(features.join(sample, "doc_id"))).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert scores[500] < 0.5 and scores[502] < 0.5
    assert toxicity.labelled_sample(table, 50).count() <= 50


def test_toxic_words_in_many_forms(spark):
    rng, rows, passage = random.Random(5), [], prose(77, 120).split()
    form = lambda i: "wumpl" + str(i).translate(str.maketrans("0123456789", "pqrstuvwxy"))
    for i in range(600):
        toxic, words = int(i % 4 == 0), prose(i + 2000, 40).split()
        if toxic:  # every form of the insult stands in one text only
            words.insert(rng.randrange(40), form(i))
        if toxic or i % 2:  # a common word that toxic texts hold slightly more often
            words.insert(rng.randrange(40), "und")
        rows.append((i, " ".join(words), toxic))
    # Toxic texts that quote one passage with other changes each time, so that they are no near copies.
    for i in range(600, 660):
        rows.append((i, " ".join(w if rng.random() > 0.1 else prose(rng.random(), 1) for w in passage) + " " + form(i), 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    sample = toxicity.labelled_sample(table.where("doc_id < 400 OR doc_id >= 600"))
    learned = toxicity.learn_words(table.select("doc_id", "text"), sample)
    features = toxicity.toxicity_features(table, learned).cache()
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(
        features, toxicity.train_toxicity(features.join(sample, "doc_id"))).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)) >= 194


def test_a_full_memory_keeps_words_in_use(monkeypatch):
    monkeypatch.setattr(token_files, "WORDS_KEPT", 20)
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded, encode_words = [], encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: encoded.extend(words) or encode_words(words))
    for i in range(40):
        text = f"a common word {prose(i, 6)}"
        assert encoder.encode([text]) == encoder._encode([text])
        assert len(encoder.known) + len(encoder.older) < 60
    assert encoded.count("common") == encoded.count("word") == 1


def test_new_words_are_looked_up_without_walking_the_older_memory():
    class Unwalked(dict):
        def __iter__(self):
            raise AssertionError("the older memory was read whole")

    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a common word and others"
    encoder.encode([text])
    encoder.older, encoder.known = Unwalked(encoder.known), {}
    assert encoder.encode([text]) == encoder._encode([text])


def test_stretches_that_occur_once_are_not_kept(spark):
    # Made up for the test: texts of random words, the last two with a passage in common.
    texts = [prose(100 + i, 200) + (" " + prose(3, 40) if i >= 18 else "") for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.repeated_stretches(docs, repeated_bytes.REPEATED_BYTES).collect()
    assert {r.doc_id for r in found} == {18, 19} and len(found) < 60


def test_texts_without_a_common_window_are_not_sorted(monkeypatch):
    # Made up for the test: texts around one anchor, of which only the first two agree for a whole window.
    window, anchor = 100, "the same thirty-two bytes, always"[:repeated_bytes.ANCHOR]
    texts = [prose(1, 40)[:60] + anchor + prose(2, 40)[:60], prose(3, 40)[:30] + prose(1, 40)[30:60] + anchor + prose(2, 40)[:60],
             prose(4, 40)[:60] + anchor + prose(5, 40)[:60], prose(6, 40)[:60] + anchor + prose(2, 40)[:30] + prose(7, 40)[:30]]
    texts = [np.frombuffer(x.encode(), dtype=np.uint8) for x in texts]
    key = repeats.gram_hashes(repeated_bytes.REPEATED_BYTES.values(texts[0][60:60 + len(anchor)]), len(anchor)).view(np.int64)[0]
    sizes, suffix_order = [], repeated_bytes.suffix_order
    monkeypatch.setattr(repeated_bytes, "suffix_order", lambda text, ends, w: sizes.append(len(ends)) or suffix_order(text, ends, w))
    for some, sort, first in ((texts, 2, [1] * 30 + [0] * 23), (texts[1:], 0, [1] * 53)):
        shard = repeats.Shard(int(key), list(range(4))[-len(some):], [0] * len(some), some)
        found = next(repeated_bytes.first_places([shard], window))
        assert sizes.pop() == sort and found[-3][0].tolist() == first
