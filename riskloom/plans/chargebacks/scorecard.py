"""Monthly scorecard of chargeback KPIs against their targets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import money_sum, percent
from riskloom.functions.rules import all_matches
from riskloom.functions.times import month_of
from riskloom.plans.chargebacks.dashboard import CHARGEBACK_LIMIT_PERCENT


@dataclass(frozen=True)
class ScorecardTargets:
    """Exclusive upper and lower bounds for the scorecard rates, in percent."""

    chargeback_rate_below: float = CHARGEBACK_LIMIT_PERCENT
    amount_rate_below: float = 0.5
    dispute_win_rate_above: float = 50
    coverage_3ds_above: float = 70


DEFAULT_TARGETS = ScorecardTargets()


def build_monthly_scorecard(
    payments: DataFrame, chargebacks: DataFrame, targets: ScorecardTargets
) -> DataFrame:
    """Compute four percentage rates and list ``missed_targets`` for each month with payments.

    Chargebacks are attributed to their filing month, following card network convention. An
    undefined rate, such as the win rate with no disputes, does not count as a missed target.
    """
    monthly_payments = payments.groupBy(month_of("created_at").alias("month")).agg(
        F.count("*").alias("total_transactions"),
        money_sum("amount").alias("revenue"),
        F.count_if("is_3ds").alias("secured"),
    )
    monthly_chargebacks = chargebacks.groupBy(
        month_of("chargeback_date").alias("month")
    ).agg(
        F.count("*").alias("total_chargebacks"),
        money_sum("amount").alias("returned"),
        F.count_if("dispute_filed").alias("filed"),
        F.count_if("dispute_won").alias("won"),
    )
    breach_conditions = {
        "chargeback_rate": F.col("chargeback_rate") >= targets.chargeback_rate_below,
        "amount_rate": F.col("amount_rate") >= targets.amount_rate_below,
        "dispute_win_rate": F.col("dispute_win_rate") <= targets.dispute_win_rate_above,
        "coverage_3ds": F.col("coverage_3ds") <= targets.coverage_3ds_above,
    }
    return (
        monthly_payments.filter(F.col("month").isNotNull())
        .join(monthly_chargebacks, "month", "left")
        .fillna(0)
        .select(
            "month",
            "total_transactions",
            "total_chargebacks",
            percent("total_chargebacks", "total_transactions").alias("chargeback_rate"),
            percent("returned", "revenue").alias("amount_rate"),
            percent("won", "filed").alias("dispute_win_rate"),
            percent("secured", "total_transactions").alias("coverage_3ds"),
        )
        .withColumn("missed_targets", all_matches(breach_conditions))
    )
