"""Repository-event jobs: the archive window, star events, missing hours and per-repository statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import stars as S
from tagpulse.plans.collect import SNAPSHOT_DAY
from tagpulse.sources.archive import archive_hour_gaps as hour_gaps, event_window
from tagpulse.session import cut_lineage
from tagpulse.sources.files import read_landed
from tagpulse.streaming.stars import hourly_star_counts


def _window(spark: SparkSession, root: str, as_of: str, days: int) -> DataFrame:
    events = read_landed(spark, root, "repo_events")
    return event_window(events, as_of, days)


def read_event_archive_window(spark: SparkSession, root: str, as_of: str = SNAPSHOT_DAY, days: int = 3) -> DataFrame:
    """Every event of the archive files of the ``days`` whole UTC days before ``as_of``."""
    return _window(spark, root, as_of, days)


def extract_star_events(spark: SparkSession, root: str) -> DataFrame:
    """Star events of the whole event table, with the repository name lifted out."""
    return S.extract_star_events(read_landed(spark, root, "repo_events"))


def archive_hour_gaps(spark: SparkSession, root: str, as_of: str = SNAPSHOT_DAY, days: int = 3) -> DataFrame:
    """Archive files of the window that never landed."""
    events = read_landed(spark, root, "repo_events")
    return hour_gaps(spark, events, as_of, days)


def daily_repo_stars(spark: SparkSession, root: str, as_of: str = SNAPSHOT_DAY, days: int = 3) -> DataFrame:
    """Star events per repository per UTC day of event time, over the window's stars."""
    return S.daily_repo_stars(S.extract_star_events(_window(spark, root, as_of, days)))


def approx_distinct_stargazers(spark: SparkSession, root: str, as_of: str = SNAPSHOT_DAY, days: int = 3) -> DataFrame:
    """Estimated distinct users starring each repository in the window."""
    return S.distinct_stargazers(_window(spark, root, as_of, days))


def repo_star_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Stars per repository in the latest hour against the average of the three days before, to spot rising ones."""
    return S.star_velocity(cut_lineage(hourly_star_counts(read_landed(spark, root, "repo_events"))))
