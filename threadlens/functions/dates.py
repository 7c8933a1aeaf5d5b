"""Parse the date, timestamp and duration strings returned by the video service.

Malformed input yields null instead of raising. Results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_date,
    overlay,
    regexp_extract,
    unix_micros,
    unix_seconds,
    when,
)

from threadlens.functions.columns import (
    ColumnOrName,
    as_column,
    null_if_empty,
    zero_if_null,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_SECONDS_OFFSET = len("yyyy-MM-ddTHH:mm:")
_DURATION_PATTERN = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"
_DURATION_UNITS = (SECONDS_PER_DAY, SECONDS_PER_HOUR, 60, 1)


def written_date(text: ColumnOrName) -> Column:
    """Parse the leading yyyy-MM-dd as a date, ignoring any UTC offset."""
    raw = as_column(text)
    return when(raw.rlike(_DATE_PATTERN), raw.substr(1, 10).try_cast("date"))


def instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with at least minute precision and a Z or UTC offset."""
    raw = as_column(text)
    has_seconds = raw.substr(_SECONDS_OFFSET, 1) == ":"
    normalized = when(has_seconds, raw).otherwise(
        overlay(raw, lit(":00"), _SECONDS_OFFSET, 0)
    )
    return when(raw.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ltz"))


def utc_year(timestamp: ColumnOrName) -> Column:
    epoch_day = floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    return F.year(date_from_unix_date(epoch_day))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def duration_seconds(text: ColumnOrName) -> Column:
    """Convert an ISO-8601 duration of whole days, hours, minutes and seconds to total seconds."""
    parts = [
        zero_if_null(
            null_if_empty(regexp_extract(text, _DURATION_PATTERN, group)).cast("double")
        )
        * seconds
        for group, seconds in enumerate(_DURATION_UNITS, start=1)
    ]
    return when(as_column(text).rlike(_DURATION_PATTERN), sum(parts))


def month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a year and month as yyyy-MM."""
    return make_date(year, month, lit(1)).cast("string").substr(1, 7)
