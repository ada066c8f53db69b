"""Repositories that the same people star.

Two repositories are alike when many of their stargazers are the same people. Only popular repositories are compared, so
what a person adds is bounded by their number, however many repositories they starred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.tags import rank_tags
from tagpulse.schemas import STAR_EVENT
from tagpulse.session import cut_lineage


def stargazers(events: DataFrame) -> DataFrame:
    """Each ``repo`` and ``user_id`` that any star event joins, once."""
    return events.where((F.col("type") == STAR_EVENT) & F.col("repo.name").isNotNull() & F.col("actor.id").isNotNull()) \
        .select(F.col("repo.name").alias("repo"), F.col("actor.id").alias("user_id")).distinct()


def popular_repos(gazers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` repositories with most ``stargazers``, ranked from 1."""
    return rank_tags(gazers.groupBy("repo").agg(F.count("*").alias("stargazers")), n, count_col="stargazers", key="repo")


def recommend_repos(gazers: DataFrame, n_popular: int = 100, n_seeds: int = 40, k: int = 6) -> DataFrame:
    """For each of the first ``n_seeds`` repositories the ``k`` popular ones most alike: ``seed, rank, repo, shared, similarity``.

    ``similarity`` is the number of shared stargazers over the root of the product of both numbers of stargazers.
    """
    gazers = cut_lineage(gazers)
    popular = cut_lineage(popular_repos(gazers, n_popular))
    starred = gazers.join(F.broadcast(popular), "repo").groupBy("user_id").agg(F.collect_list(F.struct("rank", "repo")).alias("starred"))
    pairs = starred.where(F.size("starred") > 1) \
        .select(F.explode(F.filter("starred", lambda r: r["rank"] <= n_seeds)).alias("seed"), "starred") \
        .select(F.col("seed.repo").alias("seed"), F.explode("starred.repo").alias("repo")).where("seed != repo")
    sizes = [popular.select(F.col("repo").alias(name), F.col("stargazers").alias(f"n_{name}")) for name in ("seed", "repo")]
    shared = pairs.groupBy("seed", "repo").agg(F.count("*").alias("shared")).join(F.broadcast(sizes[0]), "seed").join(F.broadcast(sizes[1]), "repo")
    # For one seed this orders as the similarity does, and equal similarities are equal to the last bit.
    order = Window.partitionBy("seed").orderBy((F.col("shared") * F.col("shared") / F.col("n_repo")).desc(), "repo")
    similarity = F.col("shared") / F.sqrt(F.col("n_seed").cast("double") * F.col("n_repo"))
    return shared.select("seed", F.row_number().over(order).alias("rank"), "repo", "shared", similarity.alias("similarity")).where(F.col("rank") <= k)


# Reference SQL (DuckDB) over the landed ``repo_events`` table.
RECOMMEND_REPOS_SQL = """
WITH g AS (SELECT DISTINCT repo.name AS repo, actor.id AS u FROM repo_events
           WHERE type = 'WatchEvent' AND repo.name IS NOT NULL AND actor.id IS NOT NULL
             AND regexp_matches(archive_file, '^2026-01-(29|30|31)-')),
p AS (SELECT repo, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, repo) AS r FROM g GROUP BY repo QUALIFY r <= 100),
s AS (SELECT a.repo AS seed, b.repo, count(*) AS shared FROM g a JOIN g b ON a.u = b.u AND a.repo != b.repo
      WHERE a.repo IN (SELECT repo FROM p WHERE r <= 40) AND b.repo IN (SELECT repo FROM p) GROUP BY ALL)
SELECT seed, CAST(row_number() OVER (PARTITION BY seed ORDER BY CAST(shared * shared AS DOUBLE) / q.n DESC, s.repo) AS INTEGER) AS rank,
       s.repo, shared, shared / sqrt(CAST(p.n AS DOUBLE) * q.n) AS similarity
FROM s JOIN p ON p.repo = seed JOIN p q ON q.repo = s.repo QUALIFY rank <= 6
"""
