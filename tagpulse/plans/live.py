"""Streaming jobs over landed files: polls to a story archive, the story topic, and hourly star counts.

Each job reads its landed table as a file stream, runs until everything available is processed, and
returns the stored result. Rerunning on the same checkpoint continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.stories import message_value, messages_at_first_poll
from tagpulse.schemas import REPO_EVENTS, STORY_MESSAGE, STORY_POLLS, TOPIC_RECORDS
from tagpulse.session import cut_lineage, workspace
from tagpulse.sources.files import read_landed
from tagpulse.streaming.polls import FIRST_SEEN_SCHEMA, fresh, latest_ids, sightings
from tagpulse.streaming.runner import read_landed_stream, read_stored, run_once, store_once
from tagpulse.streaming.stars import batch_writer, current_counts, hourly_star_counts
from tagpulse.streaming.topic import parse_story_messages, quarantine_messages, read_topic, send


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return read_landed_stream(spark, root, "story_polls.parquet", STORY_POLLS)


def latest_poll_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The first thirty ids of every newest-stories poll, as a stream."""
    ws = out or workspace(spark, "latest-poll-ids")
    ids = latest_ids(_polls(spark, root)).select("poll_id", "position", "id")
    run_once(ids, f"{ws}/ids", f"{ws}/checkpoint")
    return spark.read.parquet(f"{ws}/ids")


def first_seen_story_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each polled story id once, with the first poll showing it in its first thirty."""
    ws = out or workspace(spark, "first-seen-ids")
    store_first_seen(_polls(spark, root), ws)
    return read_stored(spark, f"{ws}/ids", FIRST_SEEN_SCHEMA)


def store_first_seen(polls: DataFrame, ws: str) -> None:
    """Take the polls that have landed and store the ids that none before them showed."""
    def store(batch: DataFrame, batch_id: int) -> None:
        store_once(fresh(batch).where("id IS NOT NULL"), f"{ws}/ids", batch_id)

    run_once(sightings(polls), None, f"{ws}/checkpoint", output_mode="update", foreach_batch=store)


def publish_first_seen(spark: SparkSession, polls: DataFrame, items: DataFrame, ws: str,
                       servers: str | None = None) -> None:
    """Producer half: new ids of each poll, looked up once at their first poll, published to the topic.

    An item landed after the id's first poll is never sent, and neither are later score changes.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        found = messages_at_first_poll(cut_lineage(fresh(batch).where("id IS NOT NULL")), items)
        values = found.where("message IS NOT NULL").select(message_value(F.col("message")).alias("value"))
        if servers:
            send(values, servers)
        else:
            store_once(values, f"{ws}/topic", batch_id)

    run_once(sightings(polls), None, f"{ws}/checkpoint-publish", output_mode="update", foreach_batch=publish)


def archive_topic(spark: SparkSession, records: DataFrame, ws: str) -> None:
    """Consumer half: parse every record and append it to the JSON archive."""
    run_once(parse_story_messages(records), f"{ws}/archive", f"{ws}/checkpoint-archive", fmt="json")


def story_stream_archive(spark: SparkSession, root: str, out: str | None = None,
                         servers: str | None = None) -> DataFrame:
    """The live job: landed polls to a deduplicated story archive through the story topic."""
    ws = out or workspace(spark, "story-stream")
    publish_first_seen(spark, _polls(spark, root), read_landed(spark, root, "story_items"), ws, servers)
    archive_topic(spark, read_topic(spark, servers=servers, folder=f"{ws}/topic"), ws)
    return spark.read.schema(STORY_MESSAGE).json(f"{ws}/archive")


def story_topic_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Consume the landed story topic from its first record and archive every parsed message."""
    ws = out or workspace(spark, "story-topic")
    archive_topic(spark, read_landed_stream(spark, root, "story_messages.parquet", TOPIC_RECORDS), ws)
    return spark.read.schema(STORY_MESSAGE).json(f"{ws}/archive")


def story_message_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records of the landed story topic that are not clean messages, written beside the archive."""
    ws = out or workspace(spark, "story-topic")
    records = read_landed_stream(spark, root, "story_messages.parquet", TOPIC_RECORDS)
    run_once(quarantine_messages(records), f"{ws}/quarantine", f"{ws}/checkpoint-quarantine", fmt="json")
    return spark.read.schema("partition int, offset bigint, reason string").json(f"{ws}/quarantine")


def streaming_repo_star_counts(spark: SparkSession, root: str, out: str | None = None,
                               glob: str = "repo_events.parquet") -> DataFrame:
    """Star events per repository per UTC hour, updated as event files arrive."""
    ws = out or workspace(spark, "hourly-stars")
    events = read_landed_stream(spark, root, glob, REPO_EVENTS)
    run_once(hourly_star_counts(events), None, f"{ws}/checkpoint", output_mode="update",
             foreach_batch=batch_writer(f"{ws}/counts"))
    return current_counts(spark, f"{ws}/counts")
