"""Fraud monitoring: daily rates, detection latency and risk tier backtesting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import percent
from riskloom.functions.rules import translate
from riskloom.functions.times import HOUR, day_of, whole_periods
from riskloom.operators.joins import counted_left_join
from riskloom.operators.shaping import union_by_name
from riskloom.plans.fraud.users import RISK_TIERS
from riskloom.sources.literals import create_local_dataframe

# Automated fraud sources, which involve neither manual review nor a bank.
AUTOMATIC_SOURCES = ("rule", "ml_model")

LATENCY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def compute_daily_fraud_rates(
    payments: DataFrame, labels: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Compute daily fraud, chargeback and automatic detection rates.

    Transactions are deduplicated by ``transaction_id`` and attributed to their earliest day.
    """
    events = union_by_name(
        [
            payments.select("transaction_id", day_of("created_at").alias("day")),
            labels.select(
                "transaction_id",
                F.lit(True).alias("fraud"),
                F.col("fraud_source").isin(*AUTOMATIC_SOURCES).alias("detected"),
            ),
            chargebacks.select("transaction_id", F.lit(True).alias("chargeback")),
        ]
    )
    flag_columns = ("fraud", "detected", "chargeback")
    return (
        events.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min("day").alias("day"),
            *[F.bool_or(name).alias(name) for name in flag_columns],
        )
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count("*").alias("transaction_count"),
            *[F.count_if(name).alias(f"{name}_count") for name in flag_columns],
        )
        .withColumns(
            {
                "fraud_rate": percent("fraud_count", "transaction_count"),
                "chargeback_rate": percent("chargeback_count", "transaction_count"),
                "detection_rate": percent("detected_count", "fraud_count"),
            }
        )
    )


def backtest_risk_tiers(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute detection and false positive rates for blocking at or above each risk tier."""
    levels = {tier: level for level, tier in enumerate(RISK_TIERS)}
    combined = union_by_name(
        [
            scored.select(
                "transaction_id", translate("risk_tier", levels).alias("level")
            ),
            labels.select(
                "transaction_id", F.col("fraud_event_id").isNotNull().alias("is_fraud")
            ),
        ]
    )
    transactions = (
        combined.groupBy("transaction_id")
        .agg(F.max("level").alias("level"), F.bool_or("is_fraud").alias("is_fraud"))
        .filter(F.col("level").isNotNull())
    )
    all_tiers = create_local_dataframe(
        scored.sparkSession, zip(levels.values()), "level int"
    )
    tier_counts = (
        union_by_name([transactions, all_tiers])
        .groupBy("level")
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )
    cumulative_window = Window.orderBy(F.desc("level"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fraud_sum = F.sum("fraud_count")
    legit_sum = F.sum(F.col("transaction_count") - F.col("fraud_count"))
    return tier_counts.select(
        translate("level", dict(enumerate(RISK_TIERS))).alias("risk_tier"),
        "transaction_count",
        "fraud_count",
        percent("fraud_count", "transaction_count").alias("fraud_rate"),
        percent(fraud_sum.over(cumulative_window), fraud_sum.over(total_window)).alias(
            "detection_rate"
        ),
        percent(legit_sum.over(cumulative_window), legit_sum.over(total_window)).alias(
            "false_positive_rate"
        ),
    )


def compute_detection_latency(labels: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute exact quantiles of payment-to-detection latency, in whole hours, per fraud source.

    Quantiles are derived from a histogram with one row per source and hour, regardless of the
    number of labels.
    """
    detections = labels.select("transaction_id", "fraud_source", "detected_at").dropna()
    payment_times = payments.select("transaction_id", "created_at")
    latency_hours = whole_periods("created_at", "detected_at", HOUR)
    histogram = (
        counted_left_join(detections, payment_times, "transaction_id")
        .filter(F.col("created_at").isNotNull())
        .groupBy("fraud_source", latency_hours.alias("hours"))
        .agg(F.sum("pairs").alias("pairs"))
    )
    source_window = Window.partitionBy("fraud_source")
    cumulative_share = F.sum("pairs").over(source_window.orderBy("hours")) / F.sum(
        "pairs"
    ).over(source_window)
    quantiles = [
        F.min(F.when(F.col("share") >= probability, F.col("hours"))).alias(name)
        for name, probability in LATENCY_QUANTILES.items()
    ]
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy("fraud_source")
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.max("hours").alias("max_hours"),
            *quantiles,
        )
    )


def get_reviewed_scores(labels: DataFrame) -> DataFrame:
    """Select detector confidence as ``score`` and the manual review outcome as ``label``."""
    return labels.select(
        "fraud_source",
        F.col("confidence_score").alias("score"),
        F.col("is_confirmed").alias("label"),
    )
