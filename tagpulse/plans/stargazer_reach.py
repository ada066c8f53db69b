"""How many different people starred each repository, for any window of hours, from a lasting store of hourly summaries.

A summary is a sketch of the people who starred one repository in one hour. Sketches of few people hold just those,
so small repositories cost some bytes. They combine without counting anyone twice, so hours may be added in any order, in
parts, or again, and the events are not needed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.time import utc_date
from tagpulse.operators.stars import SKETCH_SIZE
from tagpulse.session import cut_lineage, workspace
from tagpulse.sources.files import exists, read_landed
from tagpulse.streaming.stars import star_hours

STORED = "repo string, window_start timestamp, people binary, day string"


def hourly_summaries(events: DataFrame) -> DataFrame:
    """One sketch of the actors per repository and UTC hour with a star event; unknown actors add nothing to it."""
    return star_hours(events, "actor.id").groupBy("repo", "window_start").agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("people"))


def stored_summaries(spark: SparkSession, store: str) -> DataFrame:
    """All summaries of a store, one per repository and hour; none before the first hours are added."""
    if not exists(spark, store):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(store)


def add_events(spark: SparkSession, store: str, events: DataFrame) -> None:
    """Bring the summaries of all hours that ``events`` touch up to date.

    The store has a partition for each day, and only the days of these events are read and written. After a failure,
    adding the same events again completes the work.
    """
    new = cut_lineage(hourly_summaries(events).withColumn("day", utc_date(F.col("window_start")).cast("string")))
    days = [row["day"] for row in new.select("day").distinct().collect()]
    old = stored_summaries(spark, store).where(F.col("day").isin(days))
    merged = old.unionByName(new).groupBy("repo", "window_start", "day").agg(F.hll_union_agg("people").alias("people"))
    cut_lineage(merged).repartition("day", F.pmod(F.xxhash64("repo"), F.lit(8))).write.partitionBy("day").mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").parquet(store)


def people_within(summaries: DataFrame, hours: int = 72) -> DataFrame:
    """Estimated ``stargazers`` of each repository in the ``hours`` that end with each of its summarized hours.

    Hours are dealt into spans of that length. Each summary goes to its own span and the next, which together hold every
    window of a span, so no group grows with the age of a repository.
    """
    hour = F.floor(F.unix_seconds("window_start") / 3600)
    dealt = summaries.select("repo", "window_start", "people", hour.alias("hour")) \
        .withColumn("own", F.floor(F.col("hour") / hours)).withColumn("span", F.explode(F.array("own", F.col("own") + 1)))
    window = Window.partitionBy("repo", "span").orderBy("hour").rangeBetween(1 - hours, 0)
    return dealt.withColumn("stargazers", F.hll_sketch_estimate(F.hll_union_agg("people").over(window))) \
        .where("span = own").select("repo", "window_start", "stargazers")


def stargazer_reach(spark: SparkSession, root: str, store: str | None = None, hours: int = 72) -> DataFrame:
    """Add the landed events to the store and tell how many people starred each repository in the three days up to each hour."""
    store = store or workspace(spark, "stargazers")
    add_events(spark, store, read_landed(spark, root, "repo_events"))
    return people_within(stored_summaries(spark, store), hours)
