"""The chargeback fact table and the two summary tables derived from it."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.numbers import (
    MONEY_TOTAL,
    money_sum,
    or_zero,
    percent_half_up,
    ratio,
)
from riskloom.operators.joins import counted_left_join, skew_aware_left_join
from riskloom.operators.shaping import explode_dimensions, union_by_name
from riskloom.sources.warehouse import Warehouse

# Default fact table columns, and the extra columns included when ``detailed`` is set.
FACT_COLUMNS = (
    "chargeback_id",
    "transaction_id",
    "customer_id",
    "chargeback_amount",
    "chargeback_day",
    "chargeback_year_month",
    "chargeback_week",
    "days_to_chargeback",
    "days_to_resolution",
    "reason_code",
    "reason_category",
    "payment_method",
    "plan",
    "status",
    "currency",
    "country",
    "is_fraud_chargeback",
    "dispute_won",
    "dispute_outcome",
    "net_chargeback_loss",
    "recovered_amount",
    "device_type",
    "country_risk_level",
)
FACT_DETAILS = (
    "transaction_date",
    "chargeback_date",
    "resolution_date",
    "reason_description",
    "is_3ds",
    "is_recurring",
    "dispute_filed",
)

# Maps each reason category to its count column in the daily summary.
_REASON_COUNTS = {
    "fraud": "fraud_chargebacks",
    "service": "service_chargebacks",
    "authorization": "auth_chargebacks",
    "processing": "processing_chargebacks",
}


def trailing_days_window(num_days: int) -> WindowSpec:
    """Return a window over the last ``num_days`` rows by day, including the current row.

    The window is unpartitioned, since a table with one row per day fits in a single task.
    """
    return Window.orderBy("day").rowsBetween(1 - num_days, Window.currentRow)


def build_chargeback_facts(
    payments: DataFrame, chargebacks: DataFrame, detailed: bool = False
) -> DataFrame:
    """Left join staged chargebacks to staged payments on ``transaction_id``.

    Each chargeback produces one row per matching payment, or a single row if unmatched.
    """
    payment_attrs = payments.select(
        "transaction_id", "device_type", "country_risk_level"
    )
    columns = FACT_COLUMNS + (FACT_DETAILS if detailed else ())
    chargeback_attrs = chargebacks.select(
        [name for name in columns if name in chargebacks.columns]
    )
    return skew_aware_left_join(
        chargeback_attrs, payment_attrs, "transaction_id"
    ).select(*columns)


def build_weighted_facts(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Build weighted facts for the summaries, where each row represents ``pairs`` fact rows."""
    payment_attrs = payments.select("transaction_id", "country_risk_level")
    return counted_left_join(chargebacks, payment_attrs, "transaction_id")


def build_daily_summary(payments: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute volumes, losses, disputes, rates and rolling metrics for each day with payments.

    The rolling windows are row-based, so days without payments extend their calendar span.
    """
    daily_payments = (
        payments.filter(F.col("transaction_day").isNotNull())
        .groupBy(F.col("transaction_day").alias("day"))
        .agg(
            F.count("*").alias("total_transactions"),
            money_sum("amount").alias("total_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
            ratio(F.count_if("is_3ds_enabled"), F.count("*")).alias("pct_3ds"),
        )
    )
    totals = {
        "total_chargebacks": F.sum("pairs"),
        "chargeback_amount": _weighted_sum("chargeback_amount"),
        "recovered": _weighted_sum("recovered_amount"),
        "net_loss": _weighted_sum("net_chargeback_loss"),
        **{
            name: _weighted_count(F.col("reason_category") == reason)
            for reason, name in _REASON_COUNTS.items()
        },
        "disputes_filed": _weighted_count(F.col("dispute_filed")),
        "disputes_won": _weighted_count(F.col("dispute_won")),
        "disputes_lost": _weighted_count(~F.col("dispute_won")),
    }
    daily_chargebacks = facts.groupBy(F.col("chargeback_day").alias("day")).agg(
        *[total.alias(name) for name, total in totals.items()],
        _weighted_mean("chargeback_amount").alias("avg_chargeback_amount"),
        _weighted_mean("days_to_chargeback").alias("avg_days_to_chargeback"),
    )
    rates = {
        "chargeback_rate": ratio("total_chargebacks", "total_transactions"),
        "chargeback_amount_rate": ratio("chargeback_amount", "total_revenue"),
        "dispute_win_rate": ratio("disputes_won", "disputes_filed"),
        "fraud_chargeback_pct": ratio("fraud_chargebacks", "total_chargebacks"),
    }
    rolling_metrics = {
        "chargeback_rate_7d_avg": F.avg("chargeback_rate").over(
            trailing_days_window(7)
        ),
        "chargeback_rate_30d_avg": F.avg("chargeback_rate").over(
            trailing_days_window(30)
        ),
        "chargebacks_7d": F.sum("total_chargebacks").over(trailing_days_window(7)),
        "net_loss_30d": F.sum("net_loss")
        .over(trailing_days_window(30))
        .cast(MONEY_TOTAL),
    }
    daily_totals = daily_payments.join(daily_chargebacks, "day", "left").fillna(
        0, list(totals)
    )
    return daily_totals.withColumns(rates).withColumns(rolling_metrics)


def build_dimension_breakdown(facts: DataFrame) -> DataFrame:
    """Aggregate counts, losses and outcomes by each of six dimensions, keeping null groups."""
    dimensions = {
        "country": "country",
        "payment_method": "payment_method",
        "plan": "plan",
        "reason_category": "reason_category",
        "3ds_enabled": "is_3ds",
        "risk_level": "country_risk_level",
    }

    def weighted_percent(condition: Column) -> Column:
        return percent_half_up(_weighted_count(condition), F.sum("pairs"), places=1)

    return (
        explode_dimensions(facts, dimensions, "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(
            F.sum("pairs").alias("total_chargebacks"),
            _weighted_sum("chargeback_amount").alias("total_amount"),
            _weighted_sum("net_chargeback_loss").alias("net_loss"),
            weighted_percent(F.col("is_fraud_chargeback") == 1).alias("fraud_pct"),
            weighted_percent(F.col("dispute_won")).alias("dispute_win_rate_pct"),
        )
    )


def build_marts(
    payments: DataFrame, chargebacks: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the three marts and return control totals for reconciling them."""
    detailed_facts = build_chargeback_facts(payments, chargebacks, detailed=True)
    published_facts = warehouse.publish(
        "fct_chargebacks", detailed_facts, by_month_of="chargeback_date"
    )
    facts = published_facts.withColumn("pairs", F.lit(1).cast("bigint"))
    summaries = {
        "chargeback_daily_summary": build_daily_summary(payments, facts),
        "chargeback_by_dimension": build_dimension_breakdown(facts).sort(
            "dimension", F.desc("total_chargebacks")
        ),
    }
    marts = {"fct_chargebacks": published_facts} | warehouse.publish_all(summaries)
    control_columns = {
        "fct_chargebacks": (F.lit(1), "chargeback_amount"),
        "chargeback_daily_summary": ("total_chargebacks", "chargeback_amount"),
        "chargeback_by_dimension": ("total_chargebacks", "total_amount"),
    }
    return union_by_name(
        marts[name].agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            or_zero(F.sum(count_col)).alias("chargebacks_counted"),
            money_sum(amount_col).alias("amount_counted"),
        )
        for name, (count_col, amount_col) in control_columns.items()
    )


def _weighted_count(condition: Column) -> Column:
    return or_zero(F.sum(F.when(condition, F.col("pairs"))))


def _weighted_sum(amount_col: str) -> Column:
    return money_sum(F.col(amount_col) * F.col("pairs"))


def _weighted_mean(value_col: str) -> Column:
    return ratio(
        F.sum(F.col(value_col) * F.col("pairs")),
        _weighted_count(F.col(value_col).isNotNull()),
    )
