"""Instants from ISO-8601 text and calendar units computed in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with optional fraction and an explicit zone (Z or an offset).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def iso_instant(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fff]Z`` text (or with an offset) to a TIMESTAMP; null when it does not parse."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour that contains an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
