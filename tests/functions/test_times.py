from datetime import date, datetime
from functools import partial

from riskloom import clock
from riskloom.functions import times
from tests.functions.evaluation import evaluate

TIMESTAMP_TYPE = "timestamp_ntz"


def test_sunday_week_matches_strftime(spark):
    days = clock.date_range(date(2016, 12, 25), date(2024, 1, 10))
    assert evaluate(spark, times.sunday_week, days, "date") == [
        int(f"{day:%U}") for day in days
    ]


def test_whole_hours_are_truncated_toward_zero_and_ignore_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1, 30)
    ends = [
        datetime(2024, 3, 10, 3, 29, 59),
        datetime(2024, 3, 10, 3, 30),
        datetime(2024, 3, 10),
    ]
    hours_between = partial(times.whole_periods, length=times.HOUR)
    assert evaluate(
        spark,
        hours_between,
        [(start, end) for end in ends],
        TIMESTAMP_TYPE,
        TIMESTAMP_TYPE,
    ) == [1, 2, -1]


def test_calendar_days_counts_date_boundaries(spark):
    start = datetime(2024, 2, 28, 23, 59)
    end = datetime(2024, 3, 1)
    pairs = [(start, end), (end, start), (None, start)]
    assert evaluate(
        spark, times.calendar_days, pairs, TIMESTAMP_TYPE, TIMESTAMP_TYPE
    ) == [2, -2, None]


def test_epoch_hour_round_trip_truncates_to_hour(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59), datetime(2024, 3, 10, 2, 30)]

    def truncate_to_hour(timestamp):
        return times.start_of_epoch_hour(times.epoch_hour(timestamp))

    actual = evaluate(spark, truncate_to_hour, timestamps, TIMESTAMP_TYPE)
    assert actual == [timestamp.replace(minute=0) for timestamp in timestamps]


def test_parse_iso_date_accepts_only_strict_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-1",
        "2024-02-01T00:00",
        "2024-02-01\n",
        None,
    ]
    expected = [date(2024, 2, 29)] + [None] * 5
    assert evaluate(spark, times.parse_iso_date, texts, "string") == expected


def test_parse_iso_instant_requires_time_zone_and_converts_to_utc(spark):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:30:00.25+05:30": datetime(2023, 12, 31, 19, 0, 0, 250_000),
        "2024-01-01T00:30-0100": datetime(2024, 1, 1, 1, 30),
        "2024-01-01T00:30:00": None,
        "2024-02-30T00:00:00Z": None,
        "yesterday": None,
    }
    actual = evaluate(spark, times.parse_iso_instant, list(expected), "string")
    assert actual == list(expected.values())


def test_previous_month_and_quarter_handle_year_boundary():
    assert clock.previous_month_start(date(2024, 1, 31)) == date(2023, 12, 1)
    assert clock.previous_quarter_start(date(2024, 3, 31)) == date(2023, 10, 1)
    assert clock.previous_quarter_start(date(2024, 7, 1)) == date(2024, 4, 1)
