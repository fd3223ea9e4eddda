"""Snapshot day keys: timestamps to ``yyyy-MM-dd`` text and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "yyyy-MM-dd"
# Four-digit year, two-digit month and day, nothing else.
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_date_key(ts: Column | str) -> Column:
    """Calendar day of a timestamp or date as ``yyyy-MM-dd``; NULL stays NULL.

    A ``TIMESTAMP_NTZ`` value is formatted as written, with no zone shift.
    """
    return F.date_format(_col(ts), DAY_PATTERN)


def parse_snapshot_date(text: Column | str) -> Column:
    """The DATE a ``yyyy-MM-dd`` key denotes, or NULL when it is malformed.

    Blanks, short fields and impossible days (``2026-02-30``) give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(DAY_TEXT), F.try_to_date(t, DAY_PATTERN))


def day_number(text: Column | str) -> Column:
    """Days since 1970-01-01 of a snapshot key, for range windows over days."""
    return F.unix_date(parse_snapshot_date(text))
