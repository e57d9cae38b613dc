"""Chargeback dashboard panels, computed from raw source data."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import (
    MONEY_TOTAL,
    exact_ratio,
    money_sum,
    or_zero,
    percent,
    ratio,
)
from riskloom.functions.rules import holds
from riskloom.functions.times import day_of, timestamp_literal, in_date_range
from riskloom.operators.shaping import (
    per_day,
    explode_dimensions,
    combine_single_rows,
    top_n,
)
from riskloom.plans.chargebacks.marts import trailing_days_window

# Card networks penalize merchants whose chargebacks exceed this percentage of their payments.
CHARGEBACK_LIMIT_PERCENT = 1

# Theta sketches of 2 ** 14 entries are exact up to that many customers, with a 0.8% standard error
# beyond. Unlike HyperLogLog, their estimates do not depend on the order or partitioning of rows.
_HLL_LG_CONFIG_K = 14


@dataclass(frozen=True)
class Period:
    """A reporting period that ends at 00:00 on ``end``, unless ``whole_last_day`` is set."""

    start: date | None
    end: date | None
    whole_last_day: bool = False

    def covers(self, time_column: str) -> Column:
        if self.start is None or self.end is None:
            return F.lit(False)
        if self.whole_last_day:
            return in_date_range(time_column, self.start, self.end)
        return F.col(time_column).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def completed_from(self, chargebacks: DataFrame) -> "Period":
        """Return this period with missing bounds filled from the min and max chargeback dates."""
        if self.start and self.end:
            return self
        day = day_of("chargeback_date")
        min_date, max_date = chargebacks.agg(F.min(day), F.max(day)).first()
        return Period(self.start or min_date, self.end or max_date, self.whole_last_day)


def exceeds_chargeback_limit(chargebacks_column: str, payments_column: str) -> Column:
    """Check whether the counts exceed the limit using exact arithmetic; false with no payments."""
    threshold = CHARGEBACK_LIMIT_PERCENT * F.col(payments_column)
    return holds((threshold > 0) & (100 * F.col(chargebacks_column) > threshold))


def compute_kpis(
    payments: DataFrame, chargebacks: DataFrame, period: Period
) -> DataFrame:
    """Return a single row of volumes, losses and rates for ``period``."""
    sales = payments.filter(period.covers("created_at")).agg(
        day_of(timestamp_literal(period.start)).alias("start_date"),
        day_of(timestamp_literal(period.end)).alias("end_date"),
        F.count("*").alias("total_transactions"),
        money_sum("amount").alias("total_revenue"),
    )
    is_won = holds("dispute_won")
    amount = F.col("amount")
    losses = chargebacks.filter(period.covers("chargeback_date")).agg(
        F.count("*").alias("total_chargebacks"),
        money_sum(amount).alias("chargeback_amount"),
        F.count_if("dispute_filed").alias("disputes_filed"),
        F.count_if(is_won).alias("disputes_won"),
        money_sum(F.when(is_won, amount)).alias("recovered"),
        money_sum(F.when(~is_won, amount)).alias("net_loss"),
    )

    def percent_or_zero(numerator: str, denominator: str) -> Column:
        return or_zero(F.when(F.col(denominator) > 0, percent(numerator, denominator)))

    return combine_single_rows(sales, losses).withColumns(
        {
            "chargeback_rate": percent_or_zero(
                "total_chargebacks", "total_transactions"
            ),
            "chargeback_amount_rate": percent_or_zero(
                "chargeback_amount", "total_revenue"
            ),
            "dispute_win_rate": percent_or_zero("disputes_won", "disputes_filed"),
        }
    )


def compute_daily_trend(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Compute chargeback rates, 7-row rolling metrics and a threshold flag per day with payments."""
    sales = (
        payments.filter(F.col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("day"))
        .agg(
            F.count("transaction_id").alias("total_transactions"),
            money_sum("amount").alias("total_revenue"),
            ratio(F.count_if("is_3ds"), F.count("is_3ds")).alias("pct_3ds"),
        )
    )
    losses = chargebacks.groupBy(day_of("chargeback_date").alias("day")).agg(
        F.count("chargeback_id").alias("total_chargebacks"),
        money_sum("amount").alias("chargeback_amount"),
    )
    rate = ratio("total_chargebacks", "total_transactions")
    return (
        sales.join(losses, "day", "left")
        .fillna(0, ["total_chargebacks", "chargeback_amount"])
        .withColumns(
            {
                "chargeback_rate": rate,
                "chargeback_amount_rate": ratio("chargeback_amount", "total_revenue"),
                "chargeback_rate_7d": F.avg(rate).over(trailing_days_window(7)),
                "revenue_7d": F.sum("total_revenue")
                .over(trailing_days_window(7))
                .cast(MONEY_TOTAL),
                "above_threshold": exceeds_chargeback_limit(
                    "total_chargebacks", "total_transactions"
                ),
            }
        )
    )


def compute_chargeback_distribution(chargebacks: DataFrame) -> DataFrame:
    """Break down chargeback counts and amounts by reason and by payment method."""
    dimensions = {name: name for name in ("reason_category", "payment_method")}
    window = Window.partitionBy("dimension")
    return (
        explode_dimensions(chargebacks, dimensions, "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(
            F.count("*").alias("chargeback_count"),
            money_sum("amount").alias("total_amount"),
        )
        .withColumn(
            "count_share",
            ratio("chargeback_count", F.sum("chargeback_count").over(window)),
        )
        .filter(F.col("dimension_value").isNotNull())
        .withColumn(
            "amount_share", ratio("total_amount", F.sum("total_amount").over(window))
        )
    )


def get_riskiest_countries(
    payments: DataFrame, chargebacks: DataFrame, limit: int = 10
) -> DataFrame:
    sales = payments.groupBy(F.col("country_code").alias("country")).agg(
        F.count("transaction_id").alias("transaction_count")
    )
    losses = chargebacks.groupBy("country").agg(
        F.count("chargeback_id").alias("chargeback_count")
    )
    rates = (
        sales.filter(F.col("country").isNotNull() & (F.col("transaction_count") > 0))
        .join(losses, "country", "left")
        .fillna(0, ["chargeback_count"])
        .withColumn("rate", percent("chargeback_count", "transaction_count"))
    )
    rate_desc = exact_ratio("chargeback_count", "transaction_count").desc()
    return top_n(rates, limit, [rate_desc, "country"])


def get_latest_chargebacks(chargebacks: DataFrame, limit: int = 20) -> DataFrame:
    detail_columns = (
        "amount",
        "reason_category",
        "reason_description",
        "country",
        "payment_method",
        "status",
    )
    projected = chargebacks.select("chargeback_id", "chargeback_date", *detail_columns)
    tiebreakers = map(F.asc_nulls_last, ("chargeback_id", *detail_columns))
    return top_n(projected, limit, [F.desc_nulls_last("chargeback_date"), *tiebreakers])


def estimate_distinct_customers(
    payments: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct customers for each day and for its trailing window.

    Tasks shuffle one sketch per day instead of customer ids, and the trailing estimate merges
    the daily sketches instead of rescanning the payments.
    """
    daily_sketches = (
        payments.filter(F.col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("paid_on"))
        .agg(
            F.count("*").alias("payments"),
            F.theta_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        # Co-locate adjacent days so their sketches are merged before the next shuffle.
        .repartition(F.floor(F.unix_date("paid_on") / trailing_days))
    )
    is_same_day = F.col("day") == F.col("paid_on")
    trailing_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _HLL_LG_CONFIG_K)
    )
    return (
        per_day(
            daily_sketches, F.col("paid_on"), F.date_add("paid_on", trailing_days - 1)
        )
        .groupBy("day")
        .agg(
            F.max(F.when(is_same_day, F.col("payments"))).alias("total_transactions"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("sketch"))).alias(
                "customers_day"
            ),
            trailing_estimate.alias(f"customers_{trailing_days}d"),
        )
        .filter(F.col("total_transactions").isNotNull())
    )


def build_panels(
    payments: DataFrame, chargebacks: DataFrame, period: Period
) -> dict[str, DataFrame]:
    """Build all panels, keyed by table name. Only the KPIs are filtered to ``period``."""
    return {
        "dashboard_key_figures": compute_kpis(payments, chargebacks, period),
        "dashboard_trend": compute_daily_trend(payments, chargebacks),
        "dashboard_categories_and_methods": compute_chargeback_distribution(
            chargebacks
        ),
        "dashboard_countries": get_riskiest_countries(payments, chargebacks),
        "dashboard_recent": get_latest_chargebacks(chargebacks),
    }
