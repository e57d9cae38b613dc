"""User-level risk signals, risk scoring and the user dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import from_cents, ratio, to_cents
from riskloom.functions.rules import first_match, holds, sum_points
from riskloom.functions.times import calendar_days
from riskloom.plans.fraud.staging import FraudSources

# The points that each flag adds to a user's risk score.
USER_RISK_POINTS = {
    "has_fraud_history": 30,
    "uses_emulator": 20,
    "uses_rooted": 15,
    "multi_country_user": 10,
    "multi_device_user": 10,
    "is_new_account": 15,
}

# Risk tiers for users and payments, in ascending order.
RISK_TIERS = ("low", "medium", "high")

SPENDING_DETAIL_COLUMNS = (
    "successful_transactions",
    "avg_amount",
    "unique_countries",
    "unique_devices",
)

_PROFILE_COLUMNS = (
    "account_status",
    "is_verified",
    "verification_level",
    "signup_source",
    "signup_country",
    "registered_at",
    "last_login_at",
)


def risk_tier(score: Column) -> Column:
    return first_match({"high": score >= 50, "medium": score >= 25}, "low")


def compute_user_signals(sources: FraudSources, as_of_date: date) -> DataFrame:
    """Return one row per user with payment, fraud label and device aggregates."""
    return _join_profiles_with_signals(sources, as_of_date).drop(*_PROFILE_COLUMNS)


def build_user_dimension(
    sources: FraudSources, as_of_date: date, detailed: bool = False
) -> DataFrame:
    """Return one row per user with their profile, risk flags, score, tier and segment.

    If ``detailed`` is true, also include ``SPENDING_DETAIL_COLUMNS``.
    """
    risk_flags = {
        "has_fraud_history": F.col("confirmed_fraud_count") > 0,
        "uses_emulator": F.col("emulator_count") > 0,
        "uses_rooted": F.col("rooted_count") > 0,
        "multi_country_user": F.col("unique_countries") > 5,
        "multi_device_user": F.col("unique_devices") > 10,
        "is_new_account": holds(F.col("account_age_days") < 7),
    }
    score = F.col("risk_score")
    segment_rules = {
        "fraudster": F.col("has_fraud_history"),
        "high_risk": F.col("risk_tier") == "high",
        "suspicious_new": F.col("is_new_account") & (F.col("risk_tier") == "medium"),
        "trusted": (F.col("total_transactions") > 100) & (F.col("fraud_count") == 0),
    }
    history_columns = (
        "total_transactions",
        "total_amount",
        "fraud_count",
        "last_fraud_at",
    )
    history_columns += SPENDING_DETAIL_COLUMNS if detailed else ()
    return (
        _join_profiles_with_signals(sources, as_of_date)
        .withColumns(risk_flags)
        .select(
            "user_id",
            *_PROFILE_COLUMNS,
            "account_age_days",
            *history_columns,
            *risk_flags
        )
        .withColumn("risk_score", sum_points(USER_RISK_POINTS))
        .withColumn("risk_tier", risk_tier(score))
        .withColumn("user_segment", first_match(segment_rules, "standard"))
    )


def _join_profiles_with_signals(sources: FraudSources, as_of_date: date) -> DataFrame:
    """Join user profiles to payment, fraud and device stats. Each source is pre-aggregated to one
    row per user to avoid join fan-out and skew from high-volume users."""
    fraud_stats = sources.labels.groupBy("user_id").agg(
        F.count("*").alias("fraud_count"),
        F.count_if("is_confirmed").alias("confirmed_fraud_count"),
        F.max("detected_at").alias("last_fraud_at"),
    )
    device_stats = sources.devices.groupBy("user_id").agg(
        F.count("*").alias("device_count"),
        F.count_if("is_emulator").alias("emulator_count"),
        F.count_if("is_rooted").alias("rooted_count"),
    )
    users = sources.users.withColumnRenamed("created_at", "registered_at").select(
        "user_id",
        *_PROFILE_COLUMNS,
        calendar_days("registered_at", F.lit(as_of_date)).alias("account_age_days")
    )
    for stats in (_aggregate_spending(sources.payments), fraud_stats, device_stats):
        users = users.join(stats, "user_id", "left").fillna(
            0, stats.drop("user_id").columns
        )
    return users


def _aggregate_spending(payments: DataFrame) -> DataFrame:
    """Compute spending metrics per user. Payments are pre-aggregated by user, country and device
    because Spark triples the input rows to compute two distinct counts."""
    pre_aggregated = payments.groupBy("user_id", "country_code", "device_id").agg(
        F.count("*").alias("payments"),
        F.count_if("is_successful").alias("successes"),
        F.sum(to_cents("amount")).alias("cents"),
        F.count("amount").alias("priced"),
    )
    total_amount = from_cents(F.sum("cents"))
    return pre_aggregated.groupBy("user_id").agg(
        F.sum("payments").alias("total_transactions"),
        F.sum("successes").alias("successful_transactions"),
        total_amount.alias("total_amount"),
        ratio(total_amount, F.sum("priced")).alias("avg_amount"),
        F.count_distinct("country_code").alias("unique_countries"),
        F.count_distinct("device_id").alias("unique_devices"),
    )
