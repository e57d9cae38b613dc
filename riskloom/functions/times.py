"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_INSTANT = (
    rf"\A({_ISO_DATE}T[0-9]{{2}}:[0-9]{{2}})(:[0-9]{{2}}(?:\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)


def timestamp_literal(value: date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the first day of its month."""
    return F.trunc(day_of(time), "month")


def month_label(time: ColumnOrName) -> Column:
    """Format the month as a string, such as ``2024-03``."""
    return F.date_format(day_of(time), "yyyy-MM")


def month_number(time: ColumnOrName) -> Column:
    """Return the month as a partition value, such as 202403, or 0 if ``time`` is null."""
    day = day_of(time)
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def sunday_week(time: ColumnOrName) -> Column:
    """Return the Sunday-based week of the year. Days before the first Sunday are in week 0."""
    day = day_of(time)
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def in_date_range(time: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check that ``time`` is in the inclusive date range. Supports predicate pushdown."""
    return (as_column(time) >= timestamp_literal(start_date)) & (
        as_column(time) < timestamp_literal(end_date + DAY)
    )


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.date_diff(day_of(end), day_of(start))


def whole_periods(start: ColumnOrName, end: ColumnOrName, length: timedelta) -> Column:
    """Return the elapsed time in units of ``length``, truncated toward zero."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(length))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return whole_periods(start, end, MICROSECOND) / 1e6


def epoch_microseconds(time: ColumnOrName) -> Column:
    return whole_periods(timestamp_literal(_EPOCH), time, MICROSECOND)


def epoch_hour(time: ColumnOrName) -> Column:
    """Return the hourly bucket containing ``time``, as hours since the Unix epoch."""
    return F.unix_date(day_of(time)).cast("bigint") * 24 + F.hour(time)


def start_of_epoch_hour(hour_index: ColumnOrName) -> Column:
    return F.timestamp_add("HOUR", as_column(hour_index), timestamp_literal(_EPOCH))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset to UTC; otherwise return null."""
    prefix, seconds, offset = (
        F.regexp_extract(text, _ISO_INSTANT, group) for group in (1, 2, 3)
    )
    normalized = F.concat(
        prefix, F.when(seconds == "", ":00").otherwise(seconds), offset
    )
    epoch_micros = F.unix_micros(normalized.try_cast("timestamp_ltz"))
    return F.timestamp_add("MICROSECOND", epoch_micros, timestamp_literal(_EPOCH))
