"""Gap-filled daily order counts for active shops."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import or_zero
from riskloom.functions.times import (
    DAY,
    calendar_days,
    day_of,
    month_number,
    month_of,
    in_date_range,
)
from riskloom.operators.shaping import per_day, top_n
from riskloom.sources.warehouse import Table, Warehouse

FIRST_DAY = date(2023, 1, 1)

USAGE_SCHEMA = """
    shop_id bigint, day date, account_id bigint, integration_created_at timestamp_ntz,
    platform string, orders_count bigint, yyyymm int
"""

# Composite join key: an order belongs to a shop only if the owning account also matches.
_SHOP_KEYS = ["shop_id", "account_id"]


def usage_table(warehouse: Warehouse) -> Table:
    return warehouse.table("shop_usage_daily", USAGE_SCHEMA, partition_by="yyyymm")


def compute_daily_usage(
    shops: DataFrame, payments: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per active shop and day in the inclusive date range, clustered by month.

    Days before a shop was created are excluded. Most days have no orders, so the data is shuffled
    as one row per shop and month and only then exploded into daily rows.
    """
    monthly_orders = (
        _count_daily_orders(payments, start_date, end_date)
        .groupBy(*_SHOP_KEYS, month_of("day").alias("month"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "orders_count"))).alias(
                "by_day"
            )
        )
    )
    months = F.sequence(
        month_of("first_day"), F.lit(end_date), F.make_ym_interval(months=F.lit(1))
    )
    shop_months = (
        _filter_active_shops(shops, start_date, end_date)
        .withColumn("month", F.explode(months))
        .join(monthly_orders, [*_SHOP_KEYS, "month"], "left")
        .hint("rebalance", "month")
    )
    period_start = F.greatest("month", "first_day")
    period_end = F.least(F.last_day("month"), F.lit(end_date))
    return per_day(shop_months, period_start, period_end).select(
        "shop_id",
        "day",
        "account_id",
        "integration_created_at",
        "platform",
        or_zero(F.try_element_at("by_day", "day")).alias("orders_count"),
        month_number("month").alias("yyyymm"),
    )


def append_daily_usage(
    table: Table, shops: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Append usage for complete days after the latest stored day and return the new rows."""
    start_date = _get_next_load_date(table)
    end_date = today - DAY
    if start_date <= end_date:
        table.append(
            compute_daily_usage(shops, payments, start_date, end_date), clustered=True
        )
    is_new = (F.col("yyyymm") >= month_number(F.lit(start_date))) & (
        F.col("day") >= start_date
    )
    return table.read().filter(is_new).drop("yyyymm")


def get_top_shops_by_orders(
    shops: DataFrame, payments: DataFrame, start_date: date, end_date: date, limit: int
) -> DataFrame:
    """Return the active shops with the most orders in the inclusive date range.

    Orders dated before a shop's creation day are not counted.
    """
    eligible_orders = F.when(F.col("day") >= F.col("first_day"), F.col("orders_count"))
    active_days = calendar_days("first_day", F.lit(end_date)) + 1
    totals = (
        _filter_active_shops(shops, start_date, end_date)
        .join(_count_daily_orders(payments, start_date, end_date), _SHOP_KEYS, "left")
        .groupBy(*_SHOP_KEYS, "platform", "first_day")
        .agg(or_zero(F.sum(eligible_orders)).alias("total_orders"))
        .select(
            "shop_id",
            "platform",
            "total_orders",
            active_days.cast("bigint").alias("active_days"),
        )
    )
    return top_n(totals, limit, [F.desc("total_orders"), "shop_id"])


def _filter_active_shops(
    shops: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return active shops created by ``end_date``, with ``first_day`` clamped to ``start_date``."""
    is_active = (
        F.col("enabled") & F.col("deleted_at").isNull() & F.col("platform").isNotNull()
    )
    first_day = F.greatest(day_of("created_at"), F.lit(start_date))
    return shops.filter(is_active & (first_day <= end_date)).select(
        F.col("id").alias("shop_id"),
        "account_id",
        F.col("created_at").alias("integration_created_at"),
        "platform",
        first_day.alias("first_day"),
    )


def _count_daily_orders(
    payments: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    orders = payments.filter(in_date_range("created_at", start_date, end_date))
    return orders.groupBy(*_SHOP_KEYS, day_of("created_at").alias("day")).agg(
        F.count("*").alias("orders_count")
    )


def _get_next_load_date(table: Table) -> date:
    """Return the day after the latest stored day, scanning only the newest non-empty partition."""
    for month in reversed(table.partitions()):
        (latest_day,) = table.read_partitions([month]).agg(F.max("day")).first()
        if latest_day:
            return latest_day + DAY
    return FIRST_DAY
