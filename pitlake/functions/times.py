"""Date and timestamp functions that use UTC regardless of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitlake.functions.columns import all_of

SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a timezone-aware datetime to a literal. Naive datetimes are rejected as machine-dependent."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return F.lit(timestamp)


def _to_utc_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "SECOND",
        F.unix_seconds(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, such as ``2025-03-09T14:05:00Z``."""
    return F.concat(
        F.translate(_to_utc_ntz(timestamp).cast("string"), " ", "T"), F.lit("Z")
    )


def in_time_range(
    timestamp: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Return whether a timestamp is in ``[start, end)``. Pass ``None`` to leave either side unbounded."""
    conditions = []
    if start is not None:
        conditions.append(timestamp >= timestamp_literal(start))
    if end is not None:
        conditions.append(timestamp < timestamp_literal(end))
    return all_of(conditions)


def age_in_days(timestamp: Column, now: datetime) -> Column:
    """Return the fractional days from ``timestamp`` to ``now``, with both truncated to whole seconds."""
    return (
        F.unix_seconds(timestamp_literal(now)) - F.unix_seconds(timestamp)
    ) / SECONDS_PER_DAY
