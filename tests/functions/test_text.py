import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import text
from tests.functions.evaluation import evaluate

TEXTS = st.lists(st.text("aab1٣²é😀.\\ \n"), min_size=20, max_size=40)


def reference_text_metrics(value):
    probabilities = [count / len(value) for count in Counter(value).values()]
    return [
        -sum(p * math.log2(p) for p in probabilities),
        sum(map(str.isdecimal, value)) / max(len(value), 1),
        sum(not character.isalnum() for character in value),
        value[-1:].isdecimal(),
    ]


def spark_measures(value):
    metrics = (
        text.entropy_bits,
        text.digit_share,
        text.symbol_count,
        text.ends_with_digit,
    )
    return F.array(*[metric(value).cast("double") for metric in metrics])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(values=TEXTS)
def test_text_metrics_match_reference(spark, values):
    for value, actual in zip(values, evaluate(spark, spark_measures, values, "string")):
        assert actual == pytest.approx(list(map(float, reference_text_metrics(value))))


def test_entropy_does_not_truncate_long_text(spark):
    values = ["a" * 200_000, "a" * 100_000 + "😀" * 100_000, None]
    assert evaluate(spark, text.entropy_bits, values, "string") == [
        0,
        pytest.approx(1),
        None,
    ]


def test_splits_email_on_first_two_at_signs(spark):
    # Synthetic email addresses.
    emails = ["a@b.example", "plain", "a@b@c", "@", ""]
    assert evaluate(spark, text.email_local_part, emails, "string") == [
        "a",
        "plain",
        "a",
        "",
        "",
    ]
    assert evaluate(spark, text.email_domain, emails, "string") == [
        "b.example",
        "",
        "b",
        "",
        "",
    ]


@pytest.mark.parametrize(
    ("fragments", "found"), [(["a.c", "z"], [True, False]), ([], [False] * 2)]
)
def test_contains_any_matches_literal_substrings(spark, fragments, found):
    def contains(value):
        return text.contains_any(value, fragments)

    assert evaluate(spark, contains, ["xa.cx", "abc"], "string") == found
