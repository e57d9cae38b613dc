"""Per-user payment velocity features and anomaly flags."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import from_cents, ratio, to_cents
from riskloom.functions.rules import holds, indicator
from riskloom.functions.times import DAY, HOUR, day_of
from riskloom.operators.windows import Total, with_trailing_totals

PAYMENT_COLUMNS = (
    "transaction_id",
    "user_id",
    "device_id",
    "amount",
    "currency",
    "payment_method",
    "country_code",
    "created_at",
)

ROUND_AMOUNT_CENTS = 100_00


@dataclass(frozen=True)
class VelocityLimits:
    """Thresholds above which a payment is flagged."""

    per_hour: int = 5
    per_day: int = 20
    amount_deviation: int = 3


DEFAULT_LIMITS = VelocityLimits()


def add_velocity_features(
    payments: DataFrame,
    limits: VelocityLimits = DEFAULT_LIMITS,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Add per-user trailing aggregates, calendar fields and anomaly flags to each payment.

    If given, ``profiles`` must have one row per user. Its columns are added in the same shuffle.
    """
    cents = F.col("cents")
    payment_date = day_of("created_at")
    has_amount = indicator(cents.isNotNull())
    trailing_totals = {
        "txn_count_1h": Total(F.lit(1), HOUR),
        "txn_count_24h": Total(F.lit(1), DAY),
        "spent_24h": Total(cents, DAY),
        "priced_24h": Total(has_amount, DAY),
        "spent": Total(cents),
        "priced": Total(has_amount),
    }
    with_cents = payments.withColumn("cents", to_cents("amount"))
    total_cents = F.col("spent")
    mean_cents = ratio("spent", "priced")
    # For integer cents, `cents > x` equals `cents > floor(x)`, so `div` avoids rounding errors.
    threshold_cents = F.call_function(
        "div", total_cents * (1 + limits.amount_deviation), F.col("priced")
    )
    return with_trailing_totals(
        with_cents, "user_id", "created_at", trailing_totals, profiles
    ).select(
        *payments.columns,
        "txn_count_1h",
        "txn_count_24h",
        F.when(F.col("priced_24h") > 0, from_cents("spent_24h")).alias(
            "amount_sum_24h"
        ),
        ratio(total_cents, 100 * F.col("priced")).alias("user_avg_amount"),
        F.hour("created_at").alias("hour_of_day"),
        F.dayofweek(payment_date).alias("day_of_week"),
        holds(F.hour("created_at") <= 5).alias("is_night_transaction"),
        holds(F.weekday(payment_date) >= 5).alias("is_weekend"),
        holds(cents % ROUND_AMOUNT_CENTS == 0).alias("is_round_amount"),
        F.when(total_cents > 0, (cents - mean_cents) / mean_cents)
        .otherwise(0.0)
        .alias("amount_deviation_ratio"),
        (F.col("txn_count_1h") > limits.per_hour).alias("high_velocity_1h"),
        (F.col("txn_count_24h") > limits.per_day).alias("high_velocity_24h"),
        holds(F.when(total_cents > 0, cents > threshold_cents)).alias("unusual_amount"),
        *([] if profiles is None else profiles.drop("user_id").columns),
    )
