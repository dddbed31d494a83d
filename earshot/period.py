"""The reporting period. Jobs never read the wall clock, so reruns are deterministic."""

from datetime import UTC, datetime, timedelta

DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# The default as-of time for reports, and the number of weeks of logs before it.
AS_OF = datetime(2025, 4, 7, tzinfo=UTC)
LOGGED_WEEKS = 6


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)
