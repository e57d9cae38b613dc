"""Entry points for the activity reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.clock import DEFAULT_AS_OF
from riskloom.plans.activity import reports
from riskloom.sources.landing import read_table


def activity_daily_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Count recent events by day and event name."""
    return reports.count_events_by_day(
        _read_recent_activity(spark, data_dir, as_of, days)
    )


def activity_user_funnel(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 7,
    count: int = 100,
) -> DataFrame:
    """Return the top users by recent purchase count, with their view and add-to-cart counts."""
    return reports.get_top_buyers(
        _read_recent_activity(spark, data_dir, as_of, days), count
    )


def activity_by_source(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 1
) -> DataFrame:
    """Count recent events by their ``source`` property."""
    return reports.count_events_by_property(
        _read_recent_activity(spark, data_dir, as_of, days), "source"
    )


def _read_recent_activity(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int
) -> DataFrame:
    return reports.filter_recent_events(
        read_table(spark, data_dir, "activity_logs"), as_of.date(), days
    )
