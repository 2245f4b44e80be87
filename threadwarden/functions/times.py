"""Event time parsing and UTC time buckets, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_SECONDS_LENGTH = len("yyyy-MM-ddTHH:mm:ss")

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 string with a zone, truncated to seconds. Invalid input yields null."""
    timestamp = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    return timestamp_seconds(unix_seconds(timestamp))


def shown_time(text: Column) -> Column:
    """Drop fractional seconds and the zone for dashboard display, without converting the time."""
    return substring(text, 1, ISO_SECONDS_LENGTH)


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its UTC period, such as a minute, hour or day."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))
