from functools import partial

from riskloom.functions import rules
from tests.functions.evaluation import evaluate


def test_first_match_respects_case_order_and_uses_default_for_null(spark):
    def classify_size(value):
        return rules.first_match({"large": value > 10, "some": value > 0}, "none")

    assert evaluate(spark, classify_size, [11, 10, 0, None], "int") == [
        "large",
        "some",
        "none",
        "none",
    ]


def test_all_matches_preserves_case_order(spark):
    def get_labels(value):
        return rules.all_matches({"positive": value > 0, "even": value % 2 == 0})

    assert evaluate(spark, get_labels, [2, -2, None], "int") == [
        ["positive", "even"],
        ["even"],
        [],
    ]


def test_sum_points_ignores_null_flags(spark):
    def score(*_):
        return rules.sum_points({"input_0": 30, "input_1": 5})

    flags = [(True, True), (None, True), (False, None)]
    assert evaluate(spark, score, flags, "boolean", "boolean") == [35, 5, 0]


def test_translate_uses_default_for_unmapped_values(spark):
    lookup_price = partial(rules.translate, table={"basic": 29}, otherwise=0)
    assert evaluate(spark, lookup_price, ["basic", "Basic", None], "string") == [
        29,
        0,
        0,
    ]
