"""Exact binary classification metrics, computed from a ``score`` and a boolean ``label``.

Every distinct score is a threshold, with no binning. Scores are range-partitioned so that no task
processes all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import exact_ratio, or_zero, ratio
from riskloom.operators.skew import SLICE_NUMBER, build_quantile_bucketizer
from riskloom.operators.windows import with_running_totals

DECISION_THRESHOLD = 0.5


def precision_recall_curve(scored_df: DataFrame) -> DataFrame:
    """Return one row per threshold, predicting positive for scores at or above it.

    ``is_optimal`` marks the highest F1, with ties broken by the lowest threshold.
    """
    curve_df = _count_by_threshold(scored_df, [])
    best_threshold = curve_df.agg(_best_threshold()).scalar()
    return curve_df.select(
        F.col("score").alias("threshold"),
        F.col("hits").alias("true_positives"),
        F.col("alarms").alias("false_positives"),
        *_precision_recall_f1(F.col("hits"), F.col("alarms"), F.col("hits_overall")),
        (F.col("score") == best_threshold).alias("is_optimal"),
    )


def classifier_metrics(
    scored_df: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the confusion matrix counts and ranking metrics for each group of ``keys``.

    The counts, precision, recall and F1 treat scores above ``threshold`` as positive predictions.
    ``roc_auc`` counts ties as half and requires both classes; ``average_precision`` and
    ``optimal_threshold`` require at least one positive label.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    cumulative_tp = F.col("hits")
    is_flagged = F.col("score") > threshold

    def sum_if(count: Column, condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, count)))

    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    true_positives = sum_if(positives, is_flagged)
    false_positives = sum_if(negatives, is_flagged)
    concordant_pairs = F.sum(negatives * (cumulative_tp - positives / 2))
    precision_sum = F.sum(
        positives * ratio(cumulative_tp, cumulative_tp + F.col("alarms"))
    )
    return (
        _count_by_threshold(scored_df, keys)
        .groupBy(*keys)
        .agg(
            (total_positives + total_negatives).alias("total_samples"),
            total_positives.alias("fraud_samples"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            sum_if(negatives, ~is_flagged).alias("true_negatives"),
            sum_if(positives, ~is_flagged).alias("false_negatives"),
            *_precision_recall_f1(true_positives, false_positives, total_positives),
            ratio(
                concordant_pairs, total_positives.cast("double") * total_negatives
            ).alias("roc_auc"),
            ratio(precision_sum, total_positives).alias("average_precision"),
            F.when(total_positives > 0, _best_threshold()).alias("optimal_threshold"),
        )
    )


def _count_by_threshold(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, with the cumulative counts at or
    above it in ``hits`` and ``alarms``. Null or NaN scores and null labels are excluded.
    """
    score, label = F.col("score"), F.col("label")
    valid_df = scored_df.filter(score.isNotNull() & ~F.isnan(score) & label.isNotNull())
    positives = F.count_if(label)
    negatives = F.count_if(~label)
    sort_key = (-score).alias("order")
    counts_df = valid_df.groupBy(*keys, "score").agg(
        sort_key,
        *[positives.alias(name) for name in ("positives", "hits")],
        *[negatives.alias(name) for name in ("negatives", "alarms")],
    )
    bucketed_df = build_quantile_bucketizer(
        valid_df.select(sort_key), "order"
    ).transform(counts_df)
    return with_running_totals(
        bucketed_df, keys, SLICE_NUMBER, "order", ["hits", "alarms"]
    )


def _precision_recall_f1(tp: Column, fp: Column, positives: Column) -> list[Column]:
    return [
        or_zero(ratio(tp, tp + fp)).alias("precision"),
        or_zero(ratio(tp, positives)).alias("recall"),
        or_zero(ratio(2 * tp, tp + fp + positives)).alias("f1_score"),
    ]


def _best_threshold() -> Column:
    half_f1 = exact_ratio(
        "hits", F.col("hits") + F.col("alarms") + F.col("hits_overall")
    )
    return F.max_by("score", F.struct(half_f1, -F.col("score")))
