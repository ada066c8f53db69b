"""The lasting table of distinct star events, loaded hour by hour from the raw gzip archives.

An event that several files hold counts once, with the values of the earliest of them. That choice doesn't depend on
the order of loading, so hours may come late, in any order, in any number of runs, or again.

The table has one partition per hour, which holds the events whose earliest file is that hour's. A load
writes its own hours and, when an older hour arrives late, those later hours that lose events to it. Ids grow
with time and are sorted within the files, so the search for events already known reads a narrow range of
them. A load that was cut short is repaired by running it again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagpulse.schemas import STAR_EVENT
from tagpulse.session import cut_lineage
from tagpulse.sources.archive import archive_files, archive_hour, read_archive_files
from tagpulse.sources.files import exists

log = logging.getLogger(__name__)

#: ``hour`` is the partition. One row of each has no id: it tells that the hour was loaded, even if no event is left in it.
STORED = "id bigint, repo string, actor string, created_at string, archive_file string, hour string"


def _stored(spark: SparkSession, table: str) -> DataFrame:
    if not exists(spark, table):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(table)


def star_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per distinct star event loaded so far: ``id, repo, actor, created_at, archive_file``."""
    return _stored(spark, table).where("id IS NOT NULL").drop("hour")


def loaded_files(spark: SparkSession, table: str) -> set[str]:
    """Names of the archive files that the table was loaded from."""
    return {row["archive_file"] for row in _stored(spark, table).where("id IS NULL").select("archive_file").collect()}


def distinct_stars(events: DataFrame) -> DataFrame:
    """One row per id among the star events, with the values of its earliest file."""
    stars = events.where((F.col("type") == STAR_EVENT) & F.col("id").isNotNull()).select(
        "id", archive_hour("archive_file").alias("hour"), F.col("repo.name").alias("repo"),
        F.col("actor.login").alias("actor"), "created_at", "archive_file")
    return stars.groupBy("id").agg(F.min(F.struct("hour", "archive_file", "repo", "actor", "created_at")).alias("first")).select("id", "first.*")


def add_hours(spark: SparkSession, archives: str, table: str, names: list[str]) -> int:
    """Load the named archive files into the table; returns the number of events written, moved ones included."""
    if not names:
        return 0
    new = cut_lineage(distinct_stars(read_archive_files(spark, archives, names)))
    span = new.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    old = _stored(spark, table)
    # Loaded hours are written anew as a whole, so only what other hours hold can meet the new events.
    loading = spark.createDataFrame([(name,) for name in names], "archive_file string").withColumn("hour", archive_hour("archive_file"))
    others = old.join(F.broadcast(loading.select("hour")), "hour", "left_anti")
    met = cut_lineage(others.where(F.col("id").between(span["low"], span["high"])).select("id", F.col("hour").alias("old_hour"))
                      .join(new.select("id", "hour"), "id"))
    kept = new.join(met.where("old_hour < hour").select("id"), "id", "left_anti")
    losing = met.where("old_hour > hour")
    hours = [row["old_hour"] for row in losing.select("old_hour").distinct().collect()]
    left = others.where(F.col("hour").isin(hours)).join(losing.select("id"), "id", "left_anti")
    marks = loading.select(F.lit(None).cast("bigint").alias("id"), "archive_file", "hour")
    merged = cut_lineage(kept.unionByName(left).unionByName(marks, allowMissingColumns=True).repartition("hour").sortWithinPartitions("hour", "id"))
    written = Observation("events_written")
    merged.observe(written, F.count("id").alias("rows")).write.partitionBy("hour").mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").parquet(table)
    log.info("loaded %d hours into %s: %d events written", len(names), table, written.get["rows"])
    return int(written.get["rows"])


def load_star_history(spark: SparkSession, archives: str, table: str, at_once: int = 24 * 30) -> DataFrame:
    """Load the hours of the folder ``archives`` that the table lacks, at most ``at_once`` files in a step, and return the table."""
    known = loaded_files(spark, table)
    names = [name for name in archive_files(spark, archives) if name not in known]
    for i in range(0, len(names), at_once):
        add_hours(spark, archives, table, names[i:i + at_once])
    return star_history(spark, table)
