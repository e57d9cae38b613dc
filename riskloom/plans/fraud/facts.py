"""Fact tables for risk-scored transactions and enriched fraud events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import sum_points
from riskloom.functions.times import HOUR, calendar_days, day_of, whole_periods
from riskloom.operators.joins import lookup_join, skew_aware_left_join
from riskloom.operators.shaping import top_n_per_group
from riskloom.plans.fraud.staging import FraudSources
from riskloom.plans.fraud.users import risk_tier
from riskloom.plans.fraud.velocity import (
    DEFAULT_LIMITS,
    PAYMENT_COLUMNS,
    VelocityLimits,
    add_velocity_features,
)

# Points added to the user's risk score per payment flag. Only strong signals affect the risk tier.
STRONG_SIGNAL_POINTS = {"high_velocity_1h": 15, "unusual_amount": 20}
WEAK_SIGNAL_POINTS = {"high_velocity_24h": 10, "is_night_transaction": 5}

# Extra user columns included when ``detailed`` is set, mapped to their fact table aliases.
USER_DETAIL_ALIASES = {
    "account_age_days": "account_age_days",
    "total_transactions": "user_total_transactions",
    "fraud_count": "user_fraud_count",
}


def score_payments(
    payments: DataFrame,
    users: DataFrame,
    limits: VelocityLimits = DEFAULT_LIMITS,
    detailed: bool = False,
) -> DataFrame:
    """Add velocity features, user risk from the ``users`` dimension, and a combined score and tier
    to each payment. Payments from unknown users get a null score and the lowest tier.
    """
    user_risk = users.select(
        "user_id",
        F.col("risk_score").alias("user_risk_score"),
        "has_fraud_history",
        "is_new_account",
        *[
            F.col(column).alias(name)
            for column, name in USER_DETAIL_ALIASES.items()
            if detailed
        ],
    )
    tier_score = F.col("user_risk_score") + sum_points(STRONG_SIGNAL_POINTS)
    return (
        add_velocity_features(payments.select(*PAYMENT_COLUMNS), limits, user_risk)
        .drop("user_avg_amount", "day_of_week")
        .withColumn(
            "transaction_risk_score", tier_score + sum_points(WEAK_SIGNAL_POINTS)
        )
        .withColumn("risk_tier", risk_tier(tier_score))
    )


def build_transaction_facts(
    sources: FraudSources,
    users: DataFrame,
    limits: VelocityLimits = DEFAULT_LIMITS,
    latest_label_only: bool = False,
    detailed: bool = False,
) -> DataFrame:
    """Left join scored payments to their fraud labels.

    Each payment produces one row per label, or a single row if it has none. With
    ``latest_label_only``, only the most recently detected label is kept.
    """
    labels = sources.labels
    if latest_label_only:
        newest_first = [F.desc("detected_at"), F.struct(*labels.columns).desc()]
        labels = top_n_per_group(labels, "transaction_id", 1, newest_first)
    label_attrs = labels.select(
        "transaction_id",
        "fraud_event_id",
        "fraud_type",
        "fraud_source",
        "confidence_score",
    )
    scored = score_payments(sources.payments, users, limits, detailed)
    risk_columns = ("transaction_risk_score", "risk_tier")
    labelled = skew_aware_left_join(
        scored, label_attrs, "transaction_id", sized_by=(sources.payments, label_attrs)
    )
    return labelled.select(
        *scored.drop(*risk_columns).columns,
        F.col("fraud_event_id").isNotNull().alias("is_fraud"),
        "fraud_type",
        "fraud_source",
        F.col("confidence_score").alias("fraud_confidence"),
        *risk_columns,
    )


def build_fraud_event_facts(sources: FraudSources) -> DataFrame:
    """Enrich fraud labels with payment and user attributes.

    Users are joined on the label's ``user_id``, not the payment's.
    """
    payments = sources.payments.select(
        "transaction_id",
        F.col("amount").alias("transaction_amount"),
        "currency",
        "payment_method",
        "country_code",
        F.col("created_at").alias("transaction_at"),
    )
    account_columns = (
        "account_status",
        "is_verified",
        "signup_source",
        "user_registered_at",
    )
    users = sources.users.withColumnRenamed("created_at", "user_registered_at")
    # Join users first, since duplicate payments fan out the label rows.
    labels_with_users = lookup_join(
        sources.labels, users.select("user_id", *account_columns), "user_id"
    )
    events = skew_aware_left_join(
        labels_with_users,
        payments,
        "transaction_id",
        sized_by=(sources.labels, payments),
    )
    detected_date = day_of("detected_at")
    return events.select(
        "fraud_event_id",
        "transaction_id",
        "user_id",
        "fraud_type",
        "fraud_source",
        "confidence_score",
        "is_confirmed",
        "reviewed_by",
        "notes",
        "detected_at",
        "confirmed_at",
        *payments.drop("transaction_id").columns,
        *account_columns,
        whole_periods("transaction_at", "detected_at", HOUR).alias(
            "detection_latency_hours"
        ),
        calendar_days("user_registered_at", "transaction_at").alias(
            "account_age_at_fraud"
        ),
        detected_date.alias("detected_date"),
        F.month(detected_date).alias("detected_month"),
        F.year(detected_date).alias("detected_year"),
    )
