"""Jobs that look across articles, stories and starred repositories, and at how people respond to each technology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import labels as L
from tagpulse.operators import mentions as M
from tagpulse.operators import stargazers as G
from tagpulse.operators import tags as T
from tagpulse.operators.stars import COLLECT_STARS_SQL, extract_star_events
from tagpulse.operators.stories import COLLECT_STORIES_SQL, lookup_items, merge_story_ids, normalize_stories
from tagpulse.plans.collect import SNAPSHOT_DAY
from tagpulse.sources.archive import event_window
from tagpulse.sources.files import read_landed


def _stories(spark: SparkSession, root: str) -> DataFrame:
    return normalize_stories(lookup_items(merge_story_ids(read_landed(spark, root, "story_polls"), lists=None), read_landed(spark, root, "story_items")))


def recommend_repos(spark: SparkSession, root: str, as_of: str = SNAPSHOT_DAY, days: int = 3) -> DataFrame:
    """Up to six popular repositories for each of the top 40, by the people who starred both in the ``days`` before ``as_of``."""
    return G.recommend_repos(G.stargazers(event_window(read_landed(spark, root, "repo_events"), as_of, days)))


def technology_trends(spark: SparkSession, root: str, as_of: str = SNAPSHOT_DAY, days: int = 3) -> DataFrame:
    """How often articles, stories and recently starred repositories mention each tag of the vocabulary."""
    vocabulary = T.tag_vocabulary(T.tag_frequency(T.clean_tag_lists(read_landed(spark, root, "articles"))))
    stars = extract_star_events(event_window(read_landed(spark, root, "repo_events"), as_of, days))
    return M.technology_trends(vocabulary, _stories(spark, root), stars)


def tag_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Articles, reactions and comments per tag, to tell popular topics from merely frequent ones."""
    return T.tag_engagement(T.clean_tag_lists(read_landed(spark, root, "articles"), keep=("id", "reactions", "comments")))


def label_stories(spark: SparkSession, root: str, n_labels: int = 40) -> DataFrame:
    """The popular tag that suits each story's title best, learned from the titles of articles with such tags."""
    clean = T.clean_tag_lists(read_landed(spark, root, "articles"), keep=("id", "title"))
    labels = [row["tag"] for row in T.popular_tags(T.tag_frequency(clean), n_labels).orderBy("rank").collect()]
    return L.label_titles(_stories(spark, root), L.label_examples(clean, labels), labels)


# Reference SQL (DuckDB) over the landed tables.
TECHNOLOGY_TRENDS_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS n, title, score FROM ({COLLECT_STORIES_SQL})),
w AS (SELECT DISTINCT n, score, lower(unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM s),
a AS (SELECT word, count(*) AS stories, sum(coalesce(score, 0)) AS points FROM w GROUP BY word),
r AS (SELECT row_number() OVER () AS n, repo FROM ({COLLECT_STARS_SQL})),
v AS (SELECT DISTINCT n, lower(unnest(regexp_extract_all(repo, '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM r),
b AS (SELECT word, count(*) AS stars FROM v GROUP BY word)
SELECT tag, "count" AS occurrences, coalesce(stories, 0) AS stories, CAST(coalesce(points, 0) AS BIGINT) AS points, coalesce(stars, 0) AS stars
FROM ({T.TAG_VOCABULARY_SQL}) t LEFT JOIN a ON a.word = lower(tag) LEFT JOIN b ON b.word = lower(tag)
"""
