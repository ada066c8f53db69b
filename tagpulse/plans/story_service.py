"""The live story job kept running: every new poll is taken as it lands, its unseen stories archived, and both logged.

Each round stores what it found in one folder of its own before anything else, and the log and the archive are
made from that folder. A service stopped at any point repeats the round it was in, which changes nothing that is
stored already.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.operators.stories import message_value, messages_at_first_poll
from tagpulse.schemas import STORY_MESSAGE, STORY_POLLS
from tagpulse.session import cut_lineage, workspace
from tagpulse.sources.files import read_landed
from tagpulse.streaming.polls import fresh, sightings
from tagpulse.streaming.runner import read_landed_stream, read_stored, start, store_once
from tagpulse.streaming.topic import send

LOG = "poll_id bigint, polled_at timestamp, new_ids bigint, archived bigint"
_FOUND = "id bigint, first_poll_id bigint, first_polled_at timestamp, message struct<id: bigint, title: string, score: bigint, time: bigint>"


def start_service(polls: DataFrame, items: Callable[[], DataFrame], out: str, servers: str | None = None,
                  interval: str = "10 seconds") -> StreamingQuery:
    """Start the service on a stream of ``polls``; it runs until the returned query is stopped.

    ``items`` gives the items landed so far and is asked in every round. Stories go to the JSON archive ``out/archive``,
    and as messages to the story topic when ``servers`` names a broker. Starting again with the same ``out`` resumes.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = cut_lineage(fresh(batch))
        store_once(messages_at_first_poll(new, items()), f"{out}/found", batch_id)
        found = spark.read.schema(_FOUND).parquet(f"{out}/found/batch_id={batch_id}")
        stories = found.where("message IS NOT NULL")
        if servers:
            send(stories.select(message_value(F.col("message")).alias("value")), servers)
        store_once(stories.select("message.*"), f"{out}/archive", batch_id, "json")
        counts = found.groupBy(F.col("first_poll_id").alias("poll_id")).agg(
            F.max("first_polled_at").alias("polled_at"), F.count("id").alias("new_ids"), F.count("message").alias("archived"))
        store_once(counts, f"{out}/log", batch_id)

    return start(sightings(polls), None, f"{out}/checkpoint", output_mode="update", available_now=False, interval=interval, foreach_batch=take)


def service_log(spark: SparkSession, out: str) -> DataFrame:
    """One row for each poll taken: how many ids it showed first, and how many of them gave a story."""
    return read_stored(spark, f"{out}/log", LOG)


def archived_stories(spark: SparkSession, out: str) -> DataFrame:
    """The stories archived so far."""
    return read_stored(spark, f"{out}/archive", STORY_MESSAGE, "json")


def live_story_service(spark: SparkSession, root: str, out: str | None = None, servers: str | None = None) -> DataFrame:
    """Run the service over the landed tables until every poll has been taken, stop it, and return its log."""
    out = out or workspace(spark, "story-service")
    polls = read_landed_stream(spark, root, "story_polls.parquet", STORY_POLLS)
    query = start_service(polls, lambda: read_landed(spark, root, "story_items"), out, servers)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return service_log(spark, out)


# Reference SQL (DuckDB) over the landed ``story_polls`` and ``story_items`` tables: the service's log.
LIVE_STORY_SERVICE_SQL = """
WITH p AS (SELECT DISTINCT poll_id, polled_at, ids FROM story_polls WHERE list = 'new'),
i AS (SELECT id, poll_id, polled_at FROM (SELECT poll_id, polled_at, unnest(ids[1:30]) AS id FROM p) WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id) = 1),
h AS (SELECT DISTINCT i.id FROM i JOIN story_items s ON s.id = i.id AND s.fetched_at <= i.polled_at AND json_valid(s.body) AND json_type(s.body) = 'OBJECT')
SELECT p.poll_id, p.polled_at, count(i.id) AS new_ids, count(h.id) AS archived
FROM p LEFT JOIN i ON i.poll_id = p.poll_id LEFT JOIN h ON h.id = i.id GROUP BY ALL
"""
