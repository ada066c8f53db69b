"""The three leaderboards, written as Spark SQL over the declared feed tables.

Each query cuts with ``ORDER BY ... LIMIT`` first (a top-k: per-partition heaps, one small merge) and only
numbers the surviving rows, so no stage ever gathers all groups into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TAG_LEADERBOARD_SPARK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, tag ASC NULLS LAST) AS INT) AS rank, tag, cnt
FROM (SELECT tag, count(*) AS cnt
      FROM {table} LATERAL VIEW explode(tags) t AS tag
      GROUP BY tag ORDER BY cnt DESC, tag ASC NULLS LAST LIMIT {n})
"""

STORY_LEADERBOARD_SPARK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, id ASC NULLS LAST) AS INT) AS rank,
       id, title, score
FROM (SELECT id, title, score FROM {table} ORDER BY score DESC NULLS LAST, id ASC NULLS LAST LIMIT {n})
"""

REPO_STAR_LEADERBOARD_SPARK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stars DESC, repo ASC NULLS LAST) AS INT) AS rank, repo, stars
FROM (SELECT repo, count(*) AS stars FROM {table}
      GROUP BY repo ORDER BY stars DESC, repo ASC NULLS LAST LIMIT {n})
"""


def top_raw_tags(spark: SparkSession, table: str = "articles", n: int = 20) -> DataFrame:
    """Most used tags over every article row, with no cleaning; null elements count as the tag null."""
    return spark.sql(RAW_TAG_LEADERBOARD_SPARK_SQL.format(table=table, n=int(n)))


def top_stories(spark: SparkSession, table: str = "stories", n: int = 20) -> DataFrame:
    """Highest-scoring stories; null scores sort last, ties go to the smaller id."""
    return spark.sql(STORY_LEADERBOARD_SPARK_SQL.format(table=table, n=int(n)))


def top_starred_repos(spark: SparkSession, table: str = "stars", n: int = 20) -> DataFrame:
    """Repositories with the most star events; every event counts and null repositories form one group."""
    return spark.sql(REPO_STAR_LEADERBOARD_SPARK_SQL.format(table=table, n=int(n)))


# Reference SQL (DuckDB) over the landed ``articles`` table.
RAW_TAG_LEADERBOARD_SQL = """
WITH c AS (SELECT tag, count(*) AS cnt FROM (SELECT unnest(tags) AS tag FROM articles) GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, tag ASC NULLS LAST) AS INTEGER) AS rank, tag, cnt
FROM c QUALIFY rank <= 20
"""
