"""Upserting a newer crawl into the article table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.pages import ARTICLE_COLUMNS, normalize_articles


def latest_crawled(pages: DataFrame) -> DataFrame:
    """One winning article row per id found in the pages: latest fetch, then larger page id, then later position.

    ``max_by`` is a partial-then-final aggregation, so an id on many pages costs one buffer per partition.
    """
    rows = normalize_articles(pages, keep=("page_id", "fetched_at")).where(F.col("id").isNotNull())
    winner = F.max_by(F.struct(*ARTICLE_COLUMNS), F.struct("fetched_at", "page_id", "position"))
    return rows.groupBy("id").agg(winner.alias("w")).select(*[F.col(f"w.{c}").alias(c) for c in ARTICLE_COLUMNS])


def merge_crawl(articles: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows of ``articles`` whose id the crawl did not see (repeats kept), plus one latest row per crawled id."""
    winners = latest_crawled(pages)
    kept = articles.join(winners.select("id"), "id", "left_anti")
    return kept.select(*ARTICLE_COLUMNS).unionByName(winners)
