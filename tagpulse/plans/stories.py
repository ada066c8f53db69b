"""Story jobs: merged ids, item lookups, typed stories, topic messages and score quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import stories as S
from tagpulse.plans.collect import collect_stories
from tagpulse.sources.files import read_landed


def merge_story_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids of the polled top, new and best lists."""
    return S.merge_story_ids(read_landed(spark, root, "story_polls"))


def lookup_listed_items(spark: SparkSession, root: str) -> DataFrame:
    """The landed item of every merged id; ids without one drop out."""
    ids = S.merge_story_ids(read_landed(spark, root, "story_polls"))
    return S.lookup_items(ids, read_landed(spark, root, "story_items"))


def normalize_story_items(spark: SparkSession, root: str) -> DataFrame:
    """Every landed item with an object body as a typed story row, keyed by the landed id."""
    items = read_landed(spark, root, "story_items").dropDuplicates(["id"])
    return S.normalize_stories(items, keep_item_id=True)


def encode_story_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages for every landed item with an object body."""
    return S.encode_messages(read_landed(spark, root, "story_items").dropDuplicates(["id"]))


def approx_story_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the collected stories' scores."""
    return S.score_quantiles(collect_stories(spark, root))


def story_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every landed item fetch, first or repeated, to measure how stories gain after being polled."""
    return S.score_history(*(read_landed(spark, root, name) for name in ("story_polls", "story_items", "story_rechecks")))
