"""Star events: extraction from the event archive, daily counts and distinct stargazers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.time import iso_instant, utc_date
from tagpulse.schemas import STAR_EVENT


def extract_star_events(events: DataFrame, event_type: str = STAR_EVENT) -> DataFrame:
    """Events of exactly ``event_type`` (case and padding matter), with ``repo.name`` lifted to ``repo``."""
    return events.where(F.col("type") == event_type).select(
        "type", F.col("repo.name").alias("repo"), "created_at")


def daily_repo_stars(stars: DataFrame) -> DataFrame:
    """Star rows per UTC day of ``created_at`` and repository; null repos and unparsable times are left out."""
    day = utc_date(iso_instant("created_at"))
    return (stars.where(F.col("repo").isNotNull()).select(day.alias("day"), "repo")
            .where(F.col("day").isNotNull())
            .groupBy("day", "repo").agg(F.count(F.lit(1)).alias("stars")))


#: Sketches of people have 2 to this power registers: a relative error of about 1.6 %.
SKETCH_SIZE = 12


def distinct_stargazers(events: DataFrame, event_type: str = STAR_EVENT) -> DataFrame:
    """Estimated distinct non-null actors starring each repository.

    Sketches merge map-side, so a repository with a large share of all events costs one small buffer per partition
    rather than a hot shuffle group. Those of few people hold just their hashes.
    """
    return (events.where((F.col("type") == event_type) & F.col("repo.name").isNotNull())
            .groupBy(F.col("repo.name").alias("repo"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("actor.id", SKETCH_SIZE)).alias("stargazers")))


def star_velocity(hourly: DataFrame, trailing_hours: int = 72) -> DataFrame:
    """Each repository's stars in the latest hour beside its hourly average over the hours before.

    ``hourly`` holds ``repo, window_start, stars``. Hours without stars count as 0; hours before the first
    of all are not counted, and without any hour before the latest the average is 0.
    """
    ends = hourly.agg(F.unix_seconds(F.min("window_start")).alias("first"), F.unix_seconds(F.max("window_start")).alias("last")).first()
    last = ends["last"] or 0
    hours = min(trailing_hours, (last - (ends["first"] or 0)) // 3600)
    at = F.unix_seconds("window_start")
    stars = F.coalesce(F.sum(F.when(at == last, F.col("stars"))), F.lit(0))
    average = F.coalesce(F.sum(F.when(at < last, F.col("stars"))), F.lit(0)) / F.lit(float(max(1, hours)))
    return (hourly.where(at >= last - 3600 * trailing_hours).groupBy("repo")
            .agg(F.max("window_start").alias("window_start"), stars.alias("stars"), average.alias("trailing_average"))
            .where(F.unix_seconds("window_start") == last).withColumn("rise", F.col("stars") - F.col("trailing_average")))



# Reference SQL (DuckDB) over the landed ``repo_events`` table.
_WINDOW = ("(starts_with(archive_file, '2026-01-29-') OR starts_with(archive_file, '2026-01-30-') "
           "OR starts_with(archive_file, '2026-01-31-'))")

COLLECT_STARS_SQL = f"SELECT type, repo.name AS repo, created_at FROM repo_events WHERE {_WINDOW} AND type = 'WatchEvent'"

REPO_STAR_LEADERBOARD_SQL = f"""
WITH c AS (SELECT repo, count(*) AS stars FROM ({COLLECT_STARS_SQL}) GROUP BY repo)
SELECT CAST(row_number() OVER (ORDER BY stars DESC, repo ASC NULLS LAST) AS INTEGER) AS rank, repo, stars
FROM c QUALIFY rank <= 20
"""

DAILY_REPO_STARS_SQL = f"""
SELECT CAST(TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, repo, count(*) AS stars
FROM ({COLLECT_STARS_SQL})
WHERE repo IS NOT NULL AND regexp_matches(created_at, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z$')
GROUP BY 1, 2
"""

EXTRACT_STAR_EVENTS_SQL = "SELECT type, repo.name AS repo, created_at FROM repo_events WHERE type = 'WatchEvent'"

READ_EVENT_ARCHIVE_WINDOW_SQL = f"SELECT * FROM repo_events WHERE {_WINDOW}"

ARCHIVE_HOUR_GAPS_SQL = """
WITH e AS (SELECT strftime(DATE '2026-01-29' + CAST(i // 24 AS INTEGER), '%Y-%m-%d') || '-' || CAST(i % 24 AS VARCHAR)
                  || '.json.gz' AS archive_file FROM range(72) t(i))
SELECT archive_file FROM e WHERE archive_file NOT IN (SELECT DISTINCT archive_file FROM repo_events WHERE archive_file IS NOT NULL)
"""

# Reference SQL (DuckDB) over the landed ``repo_events`` table: stars of the latest hour against the three days before.
REPO_STAR_VELOCITY_SQL = """
WITH h AS (SELECT repo.name AS repo, date_trunc('hour', CAST(created_at AS TIMESTAMP)) AS window_start, count(*) AS stars
           FROM repo_events WHERE type = 'WatchEvent' AND repo.name IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
b AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM h),
n AS (SELECT hi, least(72, date_diff('hour', lo, hi)) AS hours FROM b),
t AS (SELECT repo, sum(stars) AS total FROM h, n WHERE window_start < hi AND window_start >= hi - INTERVAL 72 HOUR GROUP BY repo)
SELECT h.repo, CAST(h.window_start AS TIMESTAMPTZ) AS window_start, h.stars, coalesce(t.total, 0) / greatest(hours, 1) AS trailing_average,
       h.stars - coalesce(t.total, 0) / greatest(hours, 1) AS rise
FROM h JOIN n ON h.window_start = n.hi LEFT JOIN t ON t.repo = h.repo
"""
