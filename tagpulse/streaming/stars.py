"""Hourly star counts per repository, kept current as archive files arrive.

The count is a streaming aggregation in update mode. Each micro-batch's changed counts are written once to a
folder of their own, so the stored result is exactly-once. Full runs of batches are merged, so that
reading takes a few folders however long the job has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.time import iso_instant, utc_hour_start
from tagpulse.schemas import STAR_EVENT
from tagpulse.sources.files import exists, names_in

COUNTS = "repo string, window_start timestamp, stars bigint"
#: Batches, or merged runs of batches, that are merged at a time.
FAN = 10


def star_hours(events: DataFrame, *keep: str, event_type: str = STAR_EVENT) -> DataFrame:
    """``repo``, UTC hour of ``created_at`` and the ``keep`` columns of every star event that has both."""
    stars = (events.where((F.col("type") == event_type) & F.col("repo.name").isNotNull())
             .select(F.col("repo.name").alias("repo"), utc_hour_start(iso_instant("created_at")).alias("window_start"), *keep))
    return stars.where(F.col("window_start").isNotNull())


def hourly_star_counts(events: DataFrame, event_type: str = STAR_EVENT, late_limit: str | None = None) -> DataFrame:
    """Star rows per repository and UTC hour of ``created_at``; late rows and repeats all count.

    Without ``late_limit`` no row is ever dropped, and the per-hour state is kept for good; a
    ``late_limit`` (for example ``"3 hours"``) bounds the state by dropping rows later than that.
    """
    stars = star_hours(events, event_type=event_type)
    if late_limit:
        stars = stars.withWatermark("window_start", late_limit)
    return stars.groupBy("repo", "window_start").agg(F.count(F.lit(1)).alias("stars"))


def _folder(path: str, size: int, last: int) -> str:
    return f"{path}/batches={size}/last={last}"


def _latest(counts: DataFrame) -> DataFrame:
    """One row per repository and hour. Counts only grow, so the largest is the latest."""
    return counts.groupBy("repo", "window_start").agg(F.max("stars").alias("stars"))


def _read(spark: SparkSession, path: str, first: int, last: int, largest: int) -> DataFrame:
    """Counts written by the batches ``first`` to ``last``, from the fewest folders that hold no more than ``largest`` batches."""
    folders = []
    while first <= last:
        size = largest
        while size > 1 and (first % size or first + size - 1 > last or not exists(spark, f"{_folder(path, size, first + size - 1)}/_SUCCESS")):
            size //= FAN
        folders.append(_folder(path, size, first + size - 1))
        first += size
    return spark.read.schema(COUNTS).parquet(*folders)


def batch_writer(path: str):
    """A ``foreachBatch`` function that stores each batch's updated counts and merges full runs of batches.

    Every tenth batch merges the last ten, every hundredth the last ten of those, and so on. Merged batches stay where they
    are, unread. A batch that is repeated after a failure completes what is missing and changes nothing else.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        def store(counts: DataFrame, size: int) -> None:
            folder = _folder(path, size, batch_id)
            if not exists(batch.sparkSession, f"{folder}/_SUCCESS"):
                counts.write.mode("overwrite").parquet(folder)

        store(batch, 1)
        size = FAN
        while (batch_id + 1) % size == 0:
            store(_latest(_read(batch.sparkSession, path, batch_id + 1 - size, batch_id, size // FAN)), size)
            size *= FAN
    return write


def current_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored count of every (repo, window_start); empty when no batch has written yet."""
    last = max([int(name.removeprefix("last=")) for name in names_in(spark, f"{path}/batches=1")], default=-1)
    if last >= 0 and not exists(spark, f"{_folder(path, 1, last)}/_SUCCESS"):
        last -= 1
    if last < 0:
        return spark.createDataFrame([], COUNTS)
    return _latest(_read(spark, path, 0, last, FAN ** len(str(last))))
