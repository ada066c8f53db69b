"""Exact and approximate cosine nearest neighbours between two tables of dense vectors.

Both sides are hashed into blocks of at most ``block_rows`` rows. Each (query block, candidate block)
cell meets in one ``cogroup`` task, where NumPy multiplies the two small matrices and keeps only the
best ``k`` candidates per query; a final window keeps the best ``k`` per query over all cells. No pair
of rows is ever materialized as a Spark row, every group is bounded by the block size whatever the
data's skew, and the shuffle grows with (rows x blocks) rather than rows squared.

Similarity is ``dot(a, b) / (|a| * |b|)``, 0 when either norm is 0. Ranking is by similarity
descending (compared after rounding to 12 decimals, so floating-point noise does not split equal
values), then by an order key ascending (the candidate tag by default).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIE_DECIMALS = 12


def _kernel(k: int, exclude_self: bool):
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"q": q["q"].iloc[:0], "c": c["c"].iloc[:0], "o": c["o"].iloc[:0],
                                 "similarity": np.zeros(0), "simkey": np.zeros(0)})
        qv = np.vstack(q["qv"].to_numpy()).astype(np.float64)
        cv = np.vstack(c["cv"].to_numpy()).astype(np.float64)
        dots = qv @ cv.T
        denom = np.outer(np.sqrt((qv * qv).sum(axis=1)), np.sqrt((cv * cv).sum(axis=1)))
        sims = np.divide(dots, denom, out=np.zeros_like(dots), where=denom > 0)
        simkey = np.round(sims, TIE_DECIMALS)
        valid = np.ones(sims.shape, dtype=bool)
        if exclude_self:
            valid = q["q"].to_numpy()[:, None] != c["c"].to_numpy()[None, :]
        o = c["o"].to_numpy()
        order_rank = np.empty(len(o), dtype=np.int64)
        order_rank[np.argsort(o, kind="stable")] = np.arange(len(o))
        # Invalid (self) pairs sort last; among valid ones: similarity desc, then order key asc.
        primary = np.where(valid, -simkey, np.inf)
        idx = np.lexsort((np.broadcast_to(order_rank, sims.shape), primary), axis=1)[:, :k]
        rows = np.repeat(np.arange(len(q)), idx.shape[1])
        cols = idx.reshape(-1)
        keep = valid[rows, cols]
        rows, cols = rows[keep], cols[keep]
        return pd.DataFrame({
            "q": q["q"].to_numpy()[rows], "c": c["c"].to_numpy()[cols], "o": o[cols],
            "similarity": sims[rows, cols], "simkey": simkey[rows, cols],
        })
    return run


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def cell_top_k(q_cells: DataFrame, c_cells: DataFrame, k: int, order_type: T.DataType,
               exclude_self: bool = True) -> DataFrame:
    """Best ``k`` candidates per query within each cell.

    ``q_cells`` has ``cell, q, qv``; ``c_cells`` has ``cell, c, cv, o``. Rows of one cell meet in one task.
    """
    schema = T.StructType([
        T.StructField("q", T.StringType()), T.StructField("c", T.StringType()),
        T.StructField("o", order_type), T.StructField("similarity", T.DoubleType()),
        T.StructField("simkey", T.DoubleType()),
    ])
    return (q_cells.groupBy("cell").cogroup(c_cells.groupBy("cell"))
            .applyInPandas(_kernel(k, exclude_self), schema))


def best_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` best rows per query and number them; at most (cells x k) rows meet per query."""
    w = Window.partitionBy("q").orderBy(F.col("simkey").desc(), F.col("o").asc())
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("q", F.col("rank").cast("int"), "c", "o", "similarity"))


def cosine_top_k(queries: DataFrame, candidates: DataFrame, k: int, *, query_key: str = "seed",
                 cand_key: str = "tag", vector_col: str = "vector", order_col: str | None = None,
                 exclude_self: bool = True, block_rows: int = 2048) -> DataFrame:
    """For each query row, the ``k`` candidates of highest cosine similarity, exactly.

    Returns ``seed, rank, tag, similarity`` (named after ``query_key`` and ``cand_key``). With
    ``exclude_self`` a candidate whose key equals the query key is skipped. ``order_col`` of the
    candidates breaks ties (default: the candidate key).
    """
    n_q = queries.count()
    n_c = candidates.count()
    s_blocks, c_blocks = _blocks(n_q, block_rows), _blocks(n_c, block_rows)
    order = F.col(order_col) if order_col else F.col(cand_key)
    order_type = candidates.select(order.alias("o")).schema["o"].dataType
    q = queries.select(F.col(query_key).cast("string").alias("q"), F.col(vector_col).alias("qv"),
                       F.pmod(F.xxhash64(query_key), F.lit(s_blocks)).alias("qb"))
    c = candidates.select(F.col(cand_key).cast("string").alias("c"), F.col(vector_col).alias("cv"),
                          order.alias("o"), F.pmod(F.xxhash64(cand_key), F.lit(c_blocks)).alias("cb"))
    # A query row goes to every cell of its query block; a candidate row to every cell of its candidate block.
    q_cells = q.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(c_blocks - 1)),
                                             lambda b: F.col("qb") * c_blocks + b)).alias("cell"), "q", "qv")
    c_cells = c.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(s_blocks - 1)),
                                             lambda b: b * c_blocks + F.col("cb"))).alias("cell"), "c", "cv", "o")
    best = best_per_query(cell_top_k(q_cells, c_cells, k, order_type, exclude_self), k)
    return best.select(F.col("q").alias(query_key), "rank", F.col("c").alias(cand_key), "similarity")
