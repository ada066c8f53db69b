"""Connected components of a large, possibly very uneven graph, by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import cut_lineage

#: Rows that make a task worth its cost, once all cores have one.
ROWS_A_TASK = 100_000


def in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """A table of about ``rows`` rows in no more tasks than its size or the number of cores calls for.

    A step that follows writes a set of shuffle files for every task, however small, and a loop has many such steps.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_A_TASK))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges`` (``a``, ``b``).

    Every round hangs each node's larger neighbours below its smallest one, then does the same with the
    smaller neighbours, so long chains shrink by a factor each time. A node with very many neighbours is
    handled by partial minimums and joins, never gathered. Loops and repeated edges are harmless; a table
    without edges gives an empty result. Ids are longs without nulls.
    """
    stars = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, rows = None, stars.count()
    while True:
        few = lambda df: in_few_tasks(df, rows)
        both = few(stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = few(few(both.join(smallest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        joined = hung.join(least.hint("merge"), "a")
        stars = cut_lineage(few(few(joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                                    .unionByName(least.select("a", F.col("m").alias("b")))).distinct()))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, rows = now, now[0]
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
