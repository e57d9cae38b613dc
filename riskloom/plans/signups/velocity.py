"""Signup velocity per IP address and device, computed from the signup records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import or_zero
from riskloom.functions.times import DAY
from riskloom.operators.shaping import union_by_name
from riskloom.operators.windows import Total, with_trailing_totals
from riskloom.plans.signups.signals import velocity_score, velocity_flags

_VELOCITY_KEYS = {
    "ip_signups_24h": "ip_address",
    "device_signups_24h": "device_fingerprint",
}


def count_recent_signups(signups: DataFrame) -> DataFrame:
    """Count other signups from each signup's IP address and device in the trailing 24 hours."""
    counts = [
        _count_other_signups_24h(signups, key_col, output_col)
        for output_col, key_col in _VELOCITY_KEYS.items()
    ]
    count_cols = list(map(F.col, _VELOCITY_KEYS))
    return (
        union_by_name([signups.select("user_id"), *counts])
        .groupBy("user_id")
        .agg(*[or_zero(F.max(name)).alias(name) for name in _VELOCITY_KEYS])
        .withColumns(
            velocity_flags(*count_cols)
            | {"velocity_score": velocity_score(*count_cols)}
        )
    )


def _count_other_signups_24h(
    signups: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Count other signups with the same ``key_col`` in the trailing 24 hours.

    Only signups with a nonzero count are returned, so the result is typically small.
    """
    keyed_signups = signups.select("user_id", "signup_timestamp", key_col).filter(
        F.col(key_col).isNotNull()
    )
    trailing_counts = with_trailing_totals(
        keyed_signups, key_col, "signup_timestamp", {"seen": Total(F.lit(1), DAY)}
    )
    return trailing_counts.filter(F.col("seen") > 1).select(
        "user_id", (F.col("seen") - 1).alias(output_col)
    )
