"""Neighbour search, recommendations, clusters, embeddings and the report, checked by brute force."""

import json

import numpy as np
import pytest
from tagpulse.operators import tags as T
from tagpulse.operators.ann import approx_neighbours
from tagpulse.operators.neighbours import cosine_top_k
from tagpulse.operators.vectors import cooccurrence_vectors, normalize_vectors


def brute_force(vectors, seeds, k):
    out = {}
    for s in seeds:
        a = vectors[s]
        scored = []
        for t, b in vectors.items():
            if t == s:
                continue
            d = np.linalg.norm(a) * np.linalg.norm(b)
            scored.append((-(round(float(a @ b / d), 12) if d > 0 else 0.0), t))
        out[s] = [t for _, t in sorted(scored)[:k]]
    return out


def make_vectors(spark, n=60, dim=6, seed=1):
    rng = np.random.default_rng(seed)
    vecs = {f"t{i:03d}": rng.integers(0, 4, dim).astype(float) for i in range(n)}
    vecs["zero"] = np.zeros(dim)
    vecs["twin"] = vecs["t001"] * 2
    df = spark.createDataFrame([(t, [float(x) for x in v]) for t, v in vecs.items()], "tag string, vector array<double>")
    return vecs, df


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_cosine_top_k_matches_brute_force(spark, block_rows):
    vecs, df = make_vectors(spark)
    got = cosine_top_k(df.withColumnRenamed("tag", "seed"), df, 5, block_rows=block_rows).collect()
    by_seed = {}
    for r in sorted(got, key=lambda r: (r.seed, r["rank"])):
        by_seed.setdefault(r.seed, []).append(r.tag)
    assert by_seed == brute_force(vecs, list(vecs), 5)
    zero_rows = [r for r in got if r.seed == "zero"]
    assert all(r.similarity == 0.0 for r in zero_rows)


def test_approx_neighbours_recall_and_exact_similarity(spark):
    vecs, df = make_vectors(spark, n=150, dim=8, seed=3)
    got = approx_neighbours(df, 8, block_rows=16).collect()
    def cos(a, b):
        d = np.linalg.norm(a) * np.linalg.norm(b)
        return float(a @ b / d) if d > 0 else 0.0
    kth = {s: sorted((cos(vecs[s], vecs[t]) for t in vecs if t != s), reverse=True)[7] for s in vecs}
    hits = sum(1 for r in got if r.similarity >= kth[r.seed] - 1e-9)
    assert hits / (8 * len(vecs)) >= 0.9
    for r in got:
        a, b = vecs[r.seed], vecs[r.tag]
        d = np.linalg.norm(a) * np.linalg.norm(b)
        assert abs(r.similarity - (a @ b / d if d > 0 else 0.0)) < 1e-9
    assert {r.seed for r in got} == set(vecs)
