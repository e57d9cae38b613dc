from fractions import Fraction
from random import Random
from statistics import mean

import pytest

from riskloom.operators.classification import classifier_metrics, precision_recall_curve
from riskloom.sources.literals import create_local_dataframe
from tests.support import collect_sorted_tuples

SCORES_SCHEMA = "score double, label boolean"


def test_ranking_metrics_match_their_definitions(spark):
    rng = Random(7)
    scores = [round(rng.random() ** 3, 2) for _ in range(400)]
    rows = [(score, rng.random() < score + 0.1) for score in scores]
    positives = [score for score, label in rows if label]
    negatives = [score for score, label in rows if not label]

    def get_flagged_labels(threshold):
        return [label for score, label in rows if score >= threshold]

    def compute_f1(threshold):
        return Fraction(
            2 * sum(get_flagged_labels(threshold)),
            len(get_flagged_labels(threshold)) + len(positives),
        )

    invalid_rows = [(None, True), (float("nan"), True), (0.9, None)]
    metrics = classifier_metrics(
        create_local_dataframe(spark, rows + invalid_rows, SCORES_SCHEMA), []
    ).first()
    assert (metrics.total_samples, metrics.fraud_samples) == (400, len(positives))
    assert metrics.true_positives == sum(score > 0.5 for score in positives)
    assert metrics.true_negatives == sum(score <= 0.5 for score in negatives)
    pair_concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    assert metrics.roc_auc == pytest.approx(mean(pair_concordance))
    assert metrics.average_precision == pytest.approx(
        mean(mean(get_flagged_labels(score)) for score in positives)
    )
    assert metrics.optimal_threshold == max(sorted(scores), key=compute_f1)


def test_metrics_are_null_when_required_class_is_missing(spark):
    df = create_local_dataframe(
        spark, [("good", 0.2, False), ("bad", 0.2, True)], f"k string, {SCORES_SCHEMA}"
    )
    columns = ("k", "precision", "roc_auc", "average_precision", "optimal_threshold")
    assert collect_sorted_tuples(classifier_metrics(df, ["k"]), *columns) == [
        ("bad", 0.0, None, 1.0, 0.2),
        ("good", 0.0, None, None, None),
    ]


def test_lowest_threshold_is_optimal_when_f1_is_tied(spark):
    rows = [
        (float("inf"), True),
        (0.7, False),
        (0.6, False),
        (-0.0, True),
        (-1.0, False),
    ]
    curve = precision_recall_curve(create_local_dataframe(spark, rows, SCORES_SCHEMA))
    assert collect_sorted_tuples(
        curve.filter("is_optimal"), "threshold", "f1_score"
    ) == [(0.0, 2 / 3)]
