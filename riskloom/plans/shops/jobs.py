"""Entry points for the shop statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.clock import DEFAULT_AS_OF
from riskloom.functions.times import DAY
from riskloom.plans.shops import usage
from riskloom.sources.landing import read_table
from riskloom.sources.warehouse import Warehouse


def shop_usage_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the missing complete days to the shop usage table and return the new rows.

    An empty table is backfilled from each shop's first day.
    """
    table = usage.usage_table(Warehouse.open(spark, warehouse_dir))
    return usage.append_daily_usage(
        table, *_read_sources(spark, data_dir), as_of.date()
    )


def top_shops_30d(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, count: int = 10
) -> DataFrame:
    """Return the active shops with the most orders in the last 30 complete days."""
    today = as_of.date()
    return usage.get_top_shops_by_orders(
        *_read_sources(spark, data_dir), today - 30 * DAY, today - DAY, count
    )


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "shops"), read_table(spark, data_dir, "payments")
