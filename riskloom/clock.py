"""Reporting date and time helpers. All datetimes in the library are timezone-naive UTC."""

from datetime import UTC, date, datetime, timedelta

# Fixed default for ``as_of``, so that results are reproducible when the caller omits it.
# The CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2024, 7, 1, 12)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def previous_month_start(as_of: date) -> date:
    """Return the first day of the last complete month before ``as_of``."""
    return _month_start_before(as_of, 1)


def previous_quarter_start(as_of: date) -> date:
    """Return the first day of the last complete quarter before ``as_of``."""
    return _month_start_before(as_of, 3 + (as_of.month - 1) % 3)


def _month_start_before(as_of: date, months: int) -> date:
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return date(year, month + 1, 1)
