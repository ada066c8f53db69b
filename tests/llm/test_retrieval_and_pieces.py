"""Piece encoding, hard negatives and lexical search against the library or brute-force versions, with odd rows among the input."""

import collections
import math
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tagpulse.llm import hard_negatives as H
from tagpulse.llm import lexical_search as L
from tagpulse.llm import piece_bpe as P
from tagpulse.llm import text as X

SCHEMA = "doc_id long, text string, ids string, tree string"
#: Null, empty and blank texts, several spaces, the space sign itself, unknown characters, names of special tokens and long texts.
ODD = [None, "", " ", "  a  b ", "▁a ▁", "\n\t\x00", "日本 𝒳𝒳 é", "<s> </s> <0x41> <unk>", "don't stop", "ab " * 5000, "x" * 3000, "A a a b"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(ODD)] + [(8, ODD[8], None, "y"), (None, "no id a", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def by_text(rows):
    return sorted(rows, key=repr)


def test_pieces_equal_the_library(spark, odd):
    model, library = P.read_model(spark, P.model_file()), sentencepiece.SentencePieceProcessor(model_file=P.model_file())
    rows = P.decode(P.encode(odd, model, ("doc_id", "text")), model).collect()
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == library.decode(row.ids)
    assert len(rows) == odd.count()
    assert P.decode(P.encode(odd.limit(0), model), model).count() == 0
    assert P.read_model(spark, "file://" + P.model_file()) == model


def test_prefix_tables_equal_merging(spark, monkeypatch):
    monkeypatch.setattr(P, "STRETCH", 7)
    monkeypatch.setattr(P, "REMEMBERED", 2000)
    monkeypatch.setattr(P, "BORDERS", 50)
    model, library = P.read_model(spark, P.model_file()), sentencepiece.SentencePieceProcessor(model_file=P.model_file())
    rng, words = random.Random(4), P._Words(P.PrefixTables(model))
    for _ in range(4000):
        text = "".join(rng.choice(["a", "the", " ", "  ", "ing", "er", "\n", "é", "日", "𝒳", "▁", "t", "s", "1", "    "]) for _ in range(rng.randint(0, 25)))
        assert np.frombuffer(words.encode(text), np.int32).tolist() == library.encode(text)


def test_any_ids_decode_as_the_library_does(spark):
    model, library = P.read_model(spark, P.model_file()), sentencepiece.SentencePieceProcessor(model_file=P.model_file())
    rng = random.Random(5)
    rows = [([rng.choice([1, 2, 0, rng.randint(3, 258), rng.randint(259, 31999), 28705, 264]) for _ in range(rng.randint(0, 8))],) for _ in range(500)]
    for row in P.decode(spark.createDataFrame(rows + [(None,)], "ids array<int>"), model).collect():
        assert row.decoded == library.decode(row.ids or []), row.ids


def brute_negatives(rows):
    found = []
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        ranked = sorted((-score(vector, v), i, own) for i, own, v in rows if i != anchor)
        for p, positive, own in [r for r in ranked if r[2] == label][:5]:
            window = [(n, i) for n, i, own in ranked if own != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            found += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(window)]
    return sorted(found)


@pytest.mark.parametrize("block", [65_536, 150])
def test_hard_negatives_equal_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK", block)
    monkeypatch.setattr(H, "LEAF", 8)
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(12, 6)) * 60
    vectors = (centers[rng.integers(0, 12, 700)] + rng.normal(size=(700, 6)) * rng.choice([0, 1, 25], 700)[:, None]).astype(int).tolist()
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors)]
    dirty = [(None, 1, [1] * 6), (1000, None, [1] * 6), (1005, 1, None), (1010, 1, [None] * 6), rows[5]]
    table = spark.createDataFrame(rows + dirty, "vec_id long, label int, vector array<int>").withColumn("anchor_id", F.lit("x"))
    got = H.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows)
    assert H.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_cover_tree_splits_and_skips():
    rng = np.random.default_rng(7)
    centers = rng.normal(size=(20, 16)) * 1000
    vectors = (np.repeat(centers, 400, 0) + rng.normal(size=(8000, 16))).astype(np.float64).round()
    tree = H.CoverTree(vectors)
    assert len(tree.root.children) > 1
    scored = []
    tree.vectors = type("Counted", (np.ndarray,), {"__getitem__": lambda self, i: scored.append(np.size(i)) or np.asarray(self)[i]})(vectors.shape, buffer=vectors)
    ids, scores = tree.search(vectors[3], np.arange(8000), np.ones(8000, bool), [(-np.inf, np.inf)], 5)[0]
    exact = vectors @ vectors[3]
    assert ids.tolist() == np.lexsort((np.arange(8000), -exact))[:5].tolist()
    assert sum(scored) < 2000


def brute_search(docs, queries, k):
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(i, collections.Counter(words(text))) for i, text in docs if words(text)]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    frequency = collections.Counter(w for _, c in held for w in c)
    found = []
    for item, text in queries:
        scores = []
        for i, counts in held:
            m = 75 + 25 * sum(counts.values()) * total // length
            weight = lambda w: math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[w] + 1)))
            scores.append((-sum(weight(w) * (10**9 * counts[w] // (1000 * counts[w] + 12 * m)) for w in words(text) if w in counts), i))
        found += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(r for r in scores if r[0] < 0 and r[1] is not None)[:k])]
    return by_text(found)


@pytest.mark.parametrize("at_once", [5000, 4])
def test_lexical_search_equals_scoring_all(spark, odd, monkeypatch, at_once):
    monkeypatch.setattr(L, "QUERIES", at_once)
    monkeypatch.setattr(L, "STEP", 3)
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["The", "of", "é", "a"]) if rng.random() < 0.5 else f"w{rng.randint(0, 150)}" for _ in range(n))
    docs = [(100 + i, text(rng.randint(1, 60))) for i in range(300)] + [(r.doc_id, r.text) for r in odd.collect()]
    queries = [(i, text(n)) for i, n in enumerate([1, 5, 12, 30, 200, 8, 9])] + [(90, None), (91, "..."), (92, "unseen"), (93, "a a b")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    got = L.lexical_search(table, spark.createDataFrame(queries + queries[:1], "item_id int, text string"), 7)
    assert by_text(map(tuple, got.collect())) == brute_search(docs, queries, 7)
    assert L.lexical_search(table.limit(0), spark.createDataFrame(queries, "item_id int, text string")).count() == 0
    assert L.lexical_search(table, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_hashes_tell_regular_long_words_apart():
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    values = np.frombuffer(f"{a} {b} {a} x x".encode(), np.uint8)
    hashes = X.span_hashes(values, *X.spans(values != 32))
    assert hashes[0] == hashes[2] != hashes[1] and hashes[3] == hashes[4]
