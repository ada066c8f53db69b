"""Polled newest-story lists: the first ids of each poll, and each id's first sighting.

Seen ids live in checkpointed state keyed by id, so a restarted query emits no id twice. The state is a
plain aggregation, so no id leaves the JVM. As in the producer this replaces, the seen set is unbounded: an
id is never emitted again, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_SEEN_SCHEMA = "id long, first_poll_id long, first_polled_at timestamp"


def latest_ids(polls: DataFrame, n: int = 30, list_name: str = "new") -> DataFrame:
    """Positions 1 to ``n`` of each ``list_name`` poll holding a non-null id; a poll landed twice counts once."""
    newest = polls.where(F.col("list") == list_name).dropDuplicates(["poll_id"])
    return (newest.select("poll_id", "polled_at", F.posexplode(F.slice("ids", 1, n)).alias("pos", "id"))
            .where(F.col("id").isNotNull())
            .select("poll_id", "polled_at", (F.col("pos") + 1).cast("int").alias("position"), "id"))


def first_seen_ids(ids: DataFrame) -> DataFrame:
    """Each id of a batch table once, with the earliest poll showing it (ties to the smaller poll id)."""
    first = F.min(F.struct("polled_at", "poll_id"))
    return ids.groupBy("id").agg(first.alias("f")).select(
        "id", F.col("f.poll_id").alias("first_poll_id"), F.col("f.polled_at").alias("first_polled_at"))


def sightings(polls: DataFrame, n: int = 30, list_name: str = "new") -> DataFrame:
    """A stream, for update mode, of every id that polls show in their first ``n``, and of the polls themselves.

    ``first`` is the earliest poll that shows the id; in a poll's own row the id is null. ``since`` and ``now`` are the
    times of the batch that began the row's state and of the latest one; :func:`fresh` tells new rows by them.
    """
    shown = F.array_append(F.coalesce(F.slice("ids", 1, n), F.array().cast("array<bigint>")), F.lit(None))
    return (polls.where(F.col("list") == list_name).select("poll_id", "polled_at", F.explode(shown).alias("id"), F.current_timestamp().alias("at"))
            .groupBy("id", F.when(F.col("id").isNull(), F.col("poll_id")).alias("poll"))
            .agg(F.min(F.struct("polled_at", "poll_id")).alias("first"), F.min("at").alias("since"), F.max("at").alias("now")))


def fresh(batch: DataFrame) -> DataFrame:
    """The ids and polls that a batch of :func:`sightings` shows for the first time: ``id, first_poll_id, first_polled_at``."""
    return batch.where("since = now").select(
        "id", F.col("first.poll_id").alias("first_poll_id"), F.col("first.polled_at").alias("first_polled_at"))
