"""Revenue metrics from paid conversions. Conversion events are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import (
    MONEY_TOTAL,
    exact_ratio,
    money_mean,
    money_sum,
    percent_half_even,
    ratio,
)
from riskloom.functions.rules import translate

# The list price of each plan.
PLAN_PRICES = {"basic": 29, "pro": 79, "enterprise": 199}


def filter_paid_conversions(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == "paid_conversion")


def compute_revenue_totals(events: DataFrame) -> DataFrame:
    return filter_paid_conversions(events).agg(
        F.count("*").alias("paying_customers"),
        money_sum("revenue").alias("total_revenue"),
        ratio(money_sum("revenue"), F.count("*")).alias("arpu"),
    )


def compute_revenue_by_plan(events: DataFrame) -> DataFrame:
    """Compute revenue per plan. ``list_revenue`` is a fallback for feeds without amounts."""
    overall_revenue = F.sum(money_sum("revenue")).over(Window.partitionBy())
    list_revenue = F.count("*") * translate("plan", PLAN_PRICES, 0)
    return (
        filter_paid_conversions(events)
        .filter(F.col("plan").isNotNull())
        .groupBy("plan")
        .agg(
            F.count("user_id").alias("customers"),
            money_sum("revenue").alias("total_revenue"),
            money_mean("revenue").alias("avg_revenue"),
            percent_half_even(money_sum("revenue"), overall_revenue, places=1).alias(
                "revenue_share"
            ),
            list_revenue.cast(MONEY_TOTAL).alias("list_revenue"),
        )
    )


def compute_revenue_by_source(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute revenue per signup for each traffic source with a paying user, sorted descending."""
    user_revenue = (
        filter_paid_conversions(events)
        .groupBy("user_id")
        .agg(F.count("*").alias("conversions"), F.sum("revenue").alias("revenue"))
    )
    revenue_per_signup = F.bround(exact_ratio("total_revenue", "total_signups"), 2)
    return (
        users.filter(F.col("signup_source").isNotNull())
        .join(user_revenue, "user_id", "left")
        .groupBy("signup_source")
        .agg(
            F.sum("conversions").alias("customers"),
            money_sum("revenue").alias("total_revenue"),
            F.count("*").alias("total_signups"),
        )
        .filter(F.col("customers") > 0)
        .withColumn("revenue_per_signup", revenue_per_signup.cast("double"))
        .orderBy(F.desc("revenue_per_signup"), "signup_source")
    )
