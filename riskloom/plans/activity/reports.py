"""Reports on recent user activity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.json_values import as_text, get_first_member
from riskloom.functions.times import day_of, timestamp_literal
from riskloom.operators.shaping import top_n

# The event name for each step of the purchase funnel.
PURCHASE_STEPS = {"views": "page_view", "carts": "add_to_cart", "purchases": "purchase"}


def filter_recent_events(activity: DataFrame, today: date, days: int) -> DataFrame:
    """Return events created on or after the date ``days`` days before ``today``."""
    return activity.filter(
        F.col("created_at") >= timestamp_literal(today - timedelta(days))
    )


def count_events_by_day(activity: DataFrame) -> DataFrame:
    grouped = activity.groupBy(day_of("created_at").alias("day"), "event_name")
    return grouped.agg(F.count("*").alias("event_count"))


def count_events_by_property(activity: DataFrame, property_name: str) -> DataFrame:
    """Count events by the string value of a top-level JSON property.

    Events with null properties are grouped under null, and those with no such value under "".
    """
    value = F.coalesce(as_text("member"), F.when(F.col("properties").isNotNull(), ""))
    return (
        activity.withColumn("member", get_first_member("properties", property_name))
        .groupBy(value.alias(property_name))
        .agg(F.count("*").alias("event_count"))
    )


def get_top_buyers(activity: DataFrame, limit: int) -> DataFrame:
    """Return the users with the most purchases, among those with at least one page view."""
    event = F.col("event_name")
    step_counts = [
        F.count_if(event == name).alias(step) for step, name in PURCHASE_STEPS.items()
    ]
    per_user = (
        activity.filter(event.isin(*PURCHASE_STEPS.values()))
        .groupBy("user_id")
        .agg(*step_counts)
    )
    viewers = per_user.filter(F.col("views") > 0)
    return top_n(viewers, limit, [F.desc("purchases"), F.asc_nulls_last("user_id")])
