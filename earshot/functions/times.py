"""Column expressions for UTC timestamps.

Spark's ``hour``, ``to_date`` and ``date_format`` use the session time zone. These expressions operate
on epoch seconds instead, so results do not depend on the session or host configuration.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.period import to_utc

HOUR_SEC = 3600
DAY_SEC = 24 * HOUR_SEC

# Night is defined as 00:00:00 through 04:59:59.
NIGHT_HOURS = range(5)

_LOG_TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_8601_PATTERN = r"^((?!0000)\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)?)?\z"
_DAY_FIRST_PATTERN = r"^(\d\d)/(\d\d)/((?!0000)\d{4}) (\d\d:\d\d)\z"
_EPOCH_MS_PATTERN = r"^\d{13}\z"


def parse_timestamp(column: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` UTC timestamp. Return null for invalid values or other formats."""
    text = F.col(column)
    # Parsing a zone suffix costs more than parsing the timestamp. The optimizer resolves this branch once per plan.
    session_is_utc = F.current_timezone().isin("UTC", "Etc/UTC")
    utc_text = F.when(session_is_utc, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_LOG_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def parse_alternate_timestamps(column: str) -> dict[str, Column]:
    """Map each alternate format to a parsed timestamp column, which is null where the input is invalid for that format.

    The formats are ISO 8601 (from date-only up to nine fractional digits and an offset), ``dd/MM/yyyy HH:mm`` and
    13-digit epoch milliseconds. Surrounding spaces are ignored, and timestamps without an offset are treated as UTC.
    """
    text = F.trim(column)

    def extract_iso(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_8601_PATTERN, group), F.lit("")),
            F.lit(default),
        )

    iso = F.concat(
        text.substr(1, 10),
        F.lit(" "),
        extract_iso(2, "00:00"),
        extract_iso(3, ":00"),
        extract_iso(4, "Z"),
    )
    day_first = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4:00Z")
    return {
        "iso": F.when(text.rlike(_ISO_8601_PATTERN), iso.try_cast("timestamp")),
        "day_first": F.when(
            text.rlike(_DAY_FIRST_PATTERN), day_first.try_cast("timestamp")
        ),
        "epoch_ms": F.when(
            text.rlike(_EPOCH_MS_PATTERN), F.timestamp_millis(text.try_cast("long"))
        ),
    }


def parse_any_timestamp(column: str) -> Column:
    """Parse a timestamp in the standard log format or any format supported by :func:`parse_alternate_timestamps`."""
    return F.coalesce(
        parse_timestamp(column), *parse_alternate_timestamps(column).values()
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), DAY_SEC)
    parts = (utc_hour(timestamp), F.floor(second_of_day / 60) % 60, second_of_day % 60)
    time_of_day = F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in parts)
    )
    return F.concat(utc_date(timestamp).cast("string"), F.lit(" "), time_of_day)


def instant(moment: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(to_utc(moment))


def time_bucket(timestamp: Column | str, bucket_sec: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_sec)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SEC).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(time_bucket(timestamp, HOUR_SEC), 24).cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.next_day(F.date_sub(date, 7), "Monday")


def is_in_utc_hours(
    timestamp: Column | str, hours: Collection[int] = NIGHT_HOURS
) -> Column:
    """Check whether a timestamp falls in one of the given UTC hours of the day."""
    return utc_hour(timestamp).isin(list(hours))
