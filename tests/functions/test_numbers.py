import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.functions import numbers
from tests.functions.evaluation import evaluate


def test_percentages_round_ties_half_even_or_half_up(spark):
    pairs = [(1, 800), (3, 800), (-1, 800), (201, 20_000), (1, 3), (1, 0)]
    half_even = evaluate(spark, numbers.percent_half_even, pairs, "bigint", "bigint")
    half_up = evaluate(spark, numbers.percent_half_up, pairs, "bigint", "bigint")
    assert half_even == [0.12, 0.38, -0.12, 1.0, 33.33, None]
    assert half_up == [0.13, 0.38, -0.13, 1.01, 33.33, None]


def test_near_tie_with_large_counts_is_not_rounded_as_tie(spark):
    pairs = [(10**12 + 1, 800 * 10**12)]
    assert evaluate(spark, numbers.percent_half_even, pairs, "bigint", "bigint") == [
        0.13
    ]


def test_division_by_zero_returns_null(spark):
    assert evaluate(
        spark, numbers.ratio, [(1, 0), (None, 2), (1, 4)], "int", "int"
    ) == [
        None,
        None,
        0.25,
    ]


def test_money_round_trips_through_cents(spark):
    amounts = [Decimal("9999999999.99"), Decimal("-0.01"), Decimal("0.29"), None]

    def round_trip(amount):
        return numbers.from_cents(numbers.to_cents(amount))

    assert evaluate(spark, round_trip, amounts, numbers.MONEY) == amounts


def test_money_aggregates_on_empty_input(spark):
    amount = F.col("id").cast(numbers.MONEY)
    aggregates = spark.range(0).agg(
        numbers.money_sum(amount), numbers.money_mean(amount)
    )
    assert tuple(aggregates.first()) == (0, None)


def test_two_sided_normal_tail_matches_erfc(spark):
    z_scores = [step / 4 for step in range(-40, 41)] + [1.96, 1e6]
    actual = evaluate(spark, numbers.two_sided_normal_tail, [*z_scores, None], "double")
    expected = [math.erfc(abs(z_score) / math.sqrt(2)) for z_score in z_scores]
    assert actual == pytest.approx([*expected, None], abs=1e-13)
