"""Approximate cosine neighbours for every tag with an inverted-file (IVF) index.

Spherical K-means (MLlib K-means on unit vectors) splits the vocabulary into about ``sqrt(n)`` lists.
Every tag is filed under its most similar centre, and each query probes its ``n_probe`` most similar
centres. A probed list is searched exactly with the blocked kernel of :mod:`tagpulse.operators.neighbours`:
lists and their probers are both cut into blocks of at most ``block_rows`` rows, so a list holding a large
share of the vocabulary still makes only bounded tasks. Similarities are exact; only the candidate set
is approximate. A query that finds fewer than ``k`` neighbours this way is answered by the exact search.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.vectors import l2_normalize
from tagpulse.operators.neighbours import best_per_query, cell_top_k, cosine_top_k


def _centres(vectors: DataFrame, n_lists: int, seed: int) -> DataFrame:
    unit = vectors.select(array_to_vector(l2_normalize(F.col("vector"))).alias("features"))
    model = KMeans(k=n_lists, seed=seed, maxIter=10, featuresCol="features").fit(unit)
    centres = model.clusterCenters()
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(centres)]
    return vectors.sparkSession.createDataFrame(rows, "list int, vector array<double>")


def _blocks_of(col: str, block_rows: int):
    return F.greatest(F.lit(1), F.ceil(F.col(col) / F.lit(block_rows))).cast("int")


def approx_neighbours(vectors: DataFrame, k: int = 8, n_lists: int | None = None, n_probe: int | None = None,
                      seed: int = 42, block_rows: int = 2048) -> DataFrame:
    """Up to ``k`` approximate nearest other tags per tag: ``seed, rank, tag, similarity``."""
    n = vectors.count()
    n_lists = n_lists or max(1, int(round(math.sqrt(n))))
    if n_lists < 4:
        return cosine_top_k(vectors.withColumnRenamed("tag", "seed"), vectors, k)
    n_probe = n_probe or max(3, math.ceil(n_lists / 3))
    centres = _centres(vectors, n_lists, seed)
    # Filing and probing are themselves nearest-centre searches against a small table of centres.
    probes = cosine_top_k(vectors.withColumnRenamed("tag", "seed"), centres, n_probe, cand_key="list",
                          order_col="list", exclude_self=False)
    probes = probes.select(F.col("seed").alias("tag"), F.col("list").cast("int").alias("list"), "rank")
    filed = probes.where(F.col("rank") == 1).select("tag", "list")

    list_sizes = filed.groupBy("list").agg(F.count(F.lit(1)).alias("size"))
    probers = probes.groupBy("list").agg(F.count(F.lit(1)).alias("probers"))
    layout = (list_sizes.join(probers, "list", "full").na.fill(0)
              .select("list", _blocks_of("size", block_rows).alias("c_blocks"),
                      _blocks_of("probers", block_rows).alias("q_blocks")))

    cand = (filed.join(vectors, "tag").join(F.broadcast(layout), "list")
            .select("list", "q_blocks", F.pmod(F.xxhash64("tag"), F.col("c_blocks")).alias("cb"),
                    F.col("tag").alias("c"), F.col("vector").alias("cv"), F.col("tag").alias("o")))
    c_cells = cand.select(F.explode(F.transform(
        F.sequence(F.lit(0), F.col("q_blocks") - 1),
        lambda qb: F.concat_ws(":", F.col("list"), qb, F.col("cb")))).alias("cell"), "c", "cv", "o")
    query = (probes.join(vectors, "tag").join(F.broadcast(layout), "list")
             .select("list", "c_blocks", F.pmod(F.xxhash64("tag"), F.col("q_blocks")).alias("qb"),
                     F.col("tag").alias("q"), F.col("vector").alias("qv")))
    q_cells = query.select(F.explode(F.transform(
        F.sequence(F.lit(0), F.col("c_blocks") - 1),
        lambda cb: F.concat_ws(":", F.col("list"), F.col("qb"), cb))).alias("cell"), "q", "qv")

    found = best_per_query(cell_top_k(q_cells, c_cells, k, T.StringType()), k)
    found = found.select(F.col("q").alias("seed"), "rank", F.col("c").alias("tag"), "similarity").cache()
    wanted = min(k, n - 1)
    short = found.groupBy("seed").count().where(F.col("count") >= wanted).select("seed")
    missing = vectors.select(F.col("tag").alias("seed"), "vector").join(short, "seed", "left_anti")
    exact = cosine_top_k(missing, vectors, k)
    complete = found.join(short, "seed", "left_semi")
    return complete.unionByName(exact)
