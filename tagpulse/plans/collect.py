"""Collectors, the declared feed tables, leaderboards and the nightly batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.articles import merge_crawl
from tagpulse.operators.leaderboards import top_raw_tags, top_starred_repos, top_stories
from tagpulse.operators.stars import extract_star_events
from tagpulse.operators.stories import lookup_items, merge_story_ids, normalize_stories
from tagpulse.schemas import ARTICLES, STARS, STORIES
from tagpulse.session import cut_lineage, workspace
from tagpulse.sources.archive import event_window, window_days
from tagpulse.sources.catalog import register_feed_tables as declare_tables, register_table
from tagpulse.sources.files import read_jsonl, read_landed, write_jsonl
from tagpulse.sources.pages import normalize_articles, quarantine_pages

log = logging.getLogger(__name__)


#: The day in progress when the landed tables were taken; star windows hold the whole days before it.
#: Scheduled runs pass their own day.
SNAPSHOT_DAY = "2026-02-01"


def store_articles(spark: SparkSession, pages: DataFrame, path: str) -> int:
    """Flatten article pages into the article dataset at ``path`` (replaced); returns rows written."""
    n = write_jsonl(normalize_articles(pages), path)
    log.info("collected %d article rows into %s", n, path)
    return n


def store_stories(spark: SparkSession, polls: DataFrame, items: DataFrame, path: str) -> int:
    """Merge the polled id lists, look up and normalize each item, and replace the story dataset."""
    stories = normalize_stories(lookup_items(merge_story_ids(polls, lists=None), items))
    n = write_jsonl(stories, path)
    log.info("collected %d stories into %s", n, path)
    return n


def store_stars(spark: SparkSession, events: DataFrame, path: str, as_of: str, days: int = 3) -> int:
    """Keep the star events of the archive files of the ``days`` before ``as_of``; replace the star dataset."""
    n = write_jsonl(extract_star_events(event_window(events, as_of, days)), path)
    log.info("collected %d star events of %s into %s", n, window_days(as_of, days), path)
    return n


def collect_articles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed article pages to the stored article dataset, read back with its declared schema."""
    out = out or workspace(spark, "articles")
    store_articles(spark, read_landed(spark, root, "article_pages"), out)
    return read_jsonl(spark, out, ARTICLES)


def collect_stories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed polls and items to the stored story dataset, read back with its declared schema."""
    out = out or workspace(spark, "stories")
    store_stories(spark, read_landed(spark, root, "story_polls"), read_landed(spark, root, "story_items"), out)
    return read_jsonl(spark, out, STORIES)


def collect_stars(spark: SparkSession, root: str, out: str | None = None, as_of: str = SNAPSHOT_DAY,
                  days: int = 3) -> DataFrame:
    """The window's star events to the stored star dataset, read back with its declared schema."""
    out = out or workspace(spark, "stars")
    events = read_landed(spark, root, "repo_events")
    store_stars(spark, events, out, as_of, days)
    return read_jsonl(spark, out, STARS)


def collect_all(spark: SparkSession, root: str, out_root: str, as_of: str = SNAPSHOT_DAY) -> dict[str, str]:
    """Run the three collectors into ``out_root``; returns the dataset folders by table name."""
    folders = {name: f"{out_root}/{name}" for name in ("articles", "stories", "stars")}
    collect_articles(spark, root, folders["articles"])
    collect_stories(spark, root, folders["stories"])
    collect_stars(spark, root, folders["stars"], as_of)
    return folders


def register_feed_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Collect the three feeds, declare the ``articles``, ``stories`` and ``stars`` tables over them and count rows."""
    folders = collect_all(spark, root, out_root or workspace(spark, "feeds"))
    return declare_tables(spark, folders)


def raw_tag_leaderboard(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Top raw tags, queried through an ``articles`` table declared over the landed article rows."""
    articles = register_table(spark, "articles", ARTICLES, f"{root.rstrip('/')}/articles.parquet", fmt="parquet")
    return top_raw_tags(spark, articles, n)


def story_leaderboard(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Top stories, queried through the ``stories`` table declared over the collected stories."""
    out = workspace(spark, "stories")
    store_stories(spark, read_landed(spark, root, "story_polls"), read_landed(spark, root, "story_items"), out)
    stories = register_table(spark, "stories", STORIES, out)
    return top_stories(spark, stories, n)


def repo_star_leaderboard(spark: SparkSession, root: str, n: int = 20, as_of: str = SNAPSHOT_DAY) -> DataFrame:
    """Most-starred repositories of the window, queried through the ``stars`` table over the collected stars."""
    out = workspace(spark, "stars")
    events = read_landed(spark, root, "repo_events")
    store_stars(spark, events, out, as_of)
    stars = register_table(spark, "stars", STARS, out)
    return top_starred_repos(spark, stars, n)


def upsert_crawl(spark: SparkSession, table_path: str, pages: DataFrame) -> int:
    """Replace the article dataset at ``table_path`` by itself merged with a newer crawl; returns its rows.

    The merged rows are checkpointed first, so overwriting the folder they were computed from is safe,
    and applying the same pages twice gives the same table.
    """
    merged = cut_lineage(merge_crawl(read_jsonl(spark, table_path, ARTICLES), pages))
    return write_jsonl(merged, table_path)


def merge_article_crawl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the landed articles as the article dataset, upsert the crawl pages into it, and read it back."""
    out = out or workspace(spark, "articles")
    write_jsonl(read_landed(spark, root, "articles"), out)
    upsert_crawl(spark, out, read_landed(spark, root, "article_pages"))
    return read_jsonl(spark, out, ARTICLES)


def quarantine_article_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the page and object problems of the landed pages beside the article dataset, and read them back."""
    out = out or workspace(spark, "articles")
    path = f"{out}_quarantine"
    write_jsonl(quarantine_pages(read_landed(spark, root, "article_pages")), path)
    return read_jsonl(spark, path, "page_id bigint, position int, reason string")
