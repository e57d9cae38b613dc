from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.functions.times import DAY, HOUR, MICROSECOND
from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from riskloom.operators.windows import (
    Total,
    with_trailing_totals,
    with_running_totals,
    with_previous,
)
from riskloom.session import session_settings
from riskloom.sources.literals import create_local_dataframe
from tests.support import collect_sorted_tuples


@pytest.fixture(params=["1", "40", "1000000"], ids=["all hot", "some hot", "none hot"])
def any_hot_keys(spark, request):
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: request.param}):
        yield


def brute_force_total(rows, key, window_end, duration):
    def is_in_window(ts):
        if duration is None or window_end is None or ts is None:
            return duration is None or window_end is ts
        return window_end - duration <= ts <= window_end

    return sum(
        value or 0 for row_key, ts, value in rows if row_key == key and is_in_window(ts)
    )


@pytest.mark.usefixtures("any_hot_keys")
def test_trailing_totals_match_brute_force(spark):
    rng, start = Random(3), datetime(1969, 12, 31)
    offsets = [-MICROSECOND, timedelta(0), timedelta(0), MICROSECOND]
    timestamps = [
        start + hours * HOUR + offset for hours in range(50) for offset in offsets
    ] + [None] * 9
    keys = [None, None, 1, 1, 1, 2, 3, 4, 5]
    rows = [
        tuple(map(rng.choice, (keys, timestamps, [None, -7, 1, 10**12])))
        for _ in range(250)
    ]
    window_durations = {"hour": HOUR, "day": DAY, "ever": None}
    labels = {None: "never joined", 1: "busy", 2: "quiet"}

    actual = with_trailing_totals(
        create_local_dataframe(
            spark, rows, "key int, at timestamp_ntz, value bigint"
        ).repartition(3),
        "key",
        "at",
        {
            name: Total(F.col("value"), duration)
            for name, duration in window_durations.items()
        },
        attributes=create_local_dataframe(
            spark, labels.items(), "key int, label string"
        ),
    ).collect()

    assert sorted(map(repr, rows)) == sorted(repr(tuple(row[:3])) for row in actual)
    for row in actual:
        assert row.label == (row.key and labels.get(row.key))
        for name, duration in window_durations.items():
            assert row[name] == brute_force_total(rows, row.key, row.at, duration)


@pytest.mark.usefixtures("any_hot_keys")
def test_with_previous_deduplicates_and_lags_across_slices(spark):
    rng = Random(5)
    positions = [-(2**63), 2**63 - 2, 2**63 - 1, *rng.sample(range(10**12), 150)]
    rows = [
        (rng.choice([1, 1, 1, 2, 3, 4]), pos, rng.choice([None, "x"]))
        for pos in positions
    ]
    expected, previous_by_key = [], {}
    for key, position, value in sorted(rows):
        expected.append((key, position, value, previous_by_key.get(key)))
        previous_by_key[key] = (position, value)

    df = create_local_dataframe(
        spark, rows + rows[::3], "key int, position bigint, value string"
    )
    assert (
        collect_sorted_tuples(with_previous(df, "key", "position", ["value"]))
        == expected
    )


def test_running_totals_include_ties_and_accumulate_across_slices(spark):
    rows = [(None, 0, 1), (None, 0, 1), (None, 2, 25), ("a", 0, 2), ("a", 1, 11)]
    df = create_local_dataframe(
        spark, rows, "key string, slice int, at int"
    ).withColumn("n", F.lit(1))
    totals_df = with_running_totals(df, ["key"], "slice", "at", ["n"])
    assert collect_sorted_tuples(totals_df, "key", "at", "n", "n_overall") == [
        (None, 1, 2, 3),
        (None, 1, 2, 3),
        (None, 25, 3, 3),
        ("a", 2, 1, 2),
        ("a", 11, 2, 2),
    ]
