"""Entry points for the mailing statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.clock import DEFAULT_AS_OF
from riskloom.plans.mailings import campaigns, sending
from riskloom.sources.landing import read_table
from riskloom.sources.warehouse import Warehouse


def sending_stats_30d(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild and return the table of per-account e-mail counts for the last 30 days."""
    table = sending.stats_table(Warehouse.open(spark, warehouse_dir))
    sending.rebuild_account_stats(table, read_table(spark, data_dir, "mailings"), as_of)
    return table.read()


def sending_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the e-mails sent across all accounts in the last 30 days, by type."""
    return sending.compute_platform_totals(
        read_table(spark, data_dir, "mailings"), as_of
    )


def campaigns_monthly_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge last month's campaign counts into the monthly table, and return the table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    campaigns.merge_previous_month(
        warehouse, read_table(spark, data_dir, "mailings"), as_of
    )
    return campaigns.monthly_table(warehouse).read()


def campaign_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of sent campaigns, with growth and completion rates."""
    return campaigns.compute_monthly_trend(read_table(spark, data_dir, "mailings"))
