"""Hourly repository-event archives: choosing the files of a day window and spotting missing hours.

Archive files are named ``YYYY-MM-DD-H.json.gz`` with an unpadded hour. A window is chosen by file name
only, never by event time, so late events inside a window file count and the ``as_of`` day is excluded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.schemas import REPO_EVENTS


def window_days(as_of: str | dt.date, days: int = 3) -> list[str]:
    """The ``days`` whole UTC days before ``as_of`` as ``YYYY-MM-DD``, oldest first."""
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return [(end - dt.timedelta(days=d)).isoformat() for d in range(days, 0, -1)]


def in_window(file_col, as_of, days: int = 3):
    """True when an archive file name belongs to the window (a prefix test the Parquet scan can push down)."""
    cond = None
    for day in window_days(as_of, days):
        test = F.col(file_col).startswith(f"{day}-") if isinstance(file_col, str) else file_col.startswith(f"{day}-")
        cond = test if cond is None else cond | test
    return cond


def event_window(events: DataFrame, as_of, days: int = 3, file_col: str = "archive_file") -> DataFrame:
    """Rows of a landed event table whose archive file lies in the window, all columns and repeats kept."""
    return events.where(in_window(file_col, as_of, days))


def _read_files(spark: SparkSession, paths: str | list[str], glob: str) -> DataFrame:
    raw_schema = T.StructType([f for f in REPO_EVENTS.fields if f.name != "archive_file"])
    raw = spark.read.schema(raw_schema).option("pathGlobFilter", glob).json(paths)
    return raw.withColumn("archive_file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))


def read_event_archive(spark: SparkSession, root: str, as_of, days: int = 3) -> DataFrame:
    """Scan the gzip JSON archive files of the window below ``root``; missing hours are simply absent.

    The file glob selects the window, gzip is decoded by the JSON source (one task per file, as gzip
    cannot be split), and the file name becomes ``archive_file``.
    """
    glob = "{" + ",".join(window_days(as_of, days)) + "}-*.json.gz"
    return _read_files(spark, root, glob).where(in_window(F.col("archive_file"), as_of, days))


def archive_files(spark: SparkSession, root: str) -> list[str]:
    """Names of the hourly archive files that lie in ``root``, whose contents are not read."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.json.gz").load(root)
    names = listed.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("name")).where(archive_hour("name").isNotNull())
    return sorted(row["name"] for row in names.collect())


def read_archive_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Every event of the named gzip archive files in ``root``, with the name as ``archive_file``."""
    return _read_files(spark, [f"{root.rstrip('/')}/{name}" for name in names], "*.json.gz")


def archive_hour(name: str | Column) -> Column:
    """The hour of an archive file as ``YYYY-MM-DD-HH``, which sorts by time; null for other names."""
    parts = [F.regexp_extract(name, r"^(\d{4}-\d{2}-\d{2})-(1?\d|2[0-3])\.json\.gz$", i) for i in (1, 2)]
    return F.when(parts[0] != "", F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0")))


def expected_archive_files(spark: SparkSession, as_of, days: int = 3) -> DataFrame:
    """The ``24 * days`` archive file names of the window."""
    first = window_days(as_of, days)[0]
    hour = F.col("id")
    day = F.date_add(F.lit(first).cast("date"), (hour / 24).cast("int"))
    return spark.range(days * 24).select(
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("-"), (hour % 24).cast("string"),
                 F.lit(".json.gz")).alias("archive_file"))


def archive_hour_gaps(spark: SparkSession, events: DataFrame, as_of, days: int = 3,
                      file_col: str = "archive_file") -> DataFrame:
    """Expected archive files of the window with no event row: the hours the collector skipped silently.

    The present names are aggregated first (at most ``24 * days`` rows survive the partial aggregation),
    so the anti join is against a tiny table.
    """
    present = (event_window(events, as_of, days, file_col)
               .select(F.col(file_col).alias("archive_file")).distinct())
    return expected_archive_files(spark, as_of, days).join(present, "archive_file", "left_anti")
