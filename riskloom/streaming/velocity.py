"""Velocity alerts for users who exceed a payment limit in a 24-hour window that slides hourly.

A windowed aggregation would keep 24 state rows per payment indefinitely, since state must never
expire. Instead, each batch's hourly counts are appended to a table partitioned by week and sorted
by day. Only the batch's days and adjacent days are read, and only affected windows are recomputed.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.numbers import money_sum
from riskloom.functions.times import (
    day_of,
    epoch_hour,
    month_number,
    start_of_epoch_hour,
)
from riskloom.plans.fraud.velocity import DEFAULT_LIMITS
from riskloom.session import run_concurrently
from riskloom.sources.warehouse import Table, Warehouse
from riskloom.streaming.runtime import BATCH_ID

WINDOW_HOURS = 24

ALERT_KEYS = ("user_id", "window_start")
ALERTS_SCHEMA = """
    user_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, txn_count bigint,
    amount_sum decimal(22,2), yyyymm int
"""
_HOURLY_SCHEMA = f"""
    user_id bigint, hour bigint, payments bigint, amount decimal(22,2), {BATCH_ID} bigint,
    day date, week date
"""

# Maximum distance between two hours that can fall in the same window.
_MAX_WINDOW_OFFSET_HOURS = WINDOW_HOURS - 1


def alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "payment_velocity_alerts", ALERTS_SCHEMA, partition_by="yyyymm"
    )


def monitor_velocity(
    payments: DataFrame, warehouse: Warehouse, limit: int = DEFAULT_LIMITS.per_day
) -> DataStreamWriter:
    """Maintain one alert per user and window with more than ``limit`` payments."""
    valid_payments = payments.dropna(subset=["transaction_id", "user_id", "created_at"])
    payments_with_hour = valid_payments.select(
        "user_id", epoch_hour("created_at").alias("hour"), "amount"
    )
    return payments_with_hour.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_payment_batch(
            batch_df, batch_id, warehouse, limit
        )
    )


def process_payment_batch(
    batch_df: DataFrame, batch_id: int, warehouse: Warehouse, limit: int
) -> None:
    """Append a micro-batch's hourly counts and upsert alerts for the affected windows.

    Counts only increase, so alerts are inserted or updated but never deleted.
    """
    hourly_table = warehouse.table(
        "payment_velocity_weeks", _HOURLY_SCHEMA, "week", sort_by=["day"]
    )
    day, week = F.col("day"), F.trunc("day", "week")
    counts = (
        batch_df.groupBy("user_id", "hour")
        .agg(F.count("*").alias("payments"), money_sum("amount").alias("amount"))
        .withColumns(
            {BATCH_ID: F.lit(batch_id), "day": day_of(start_of_epoch_hour("hour"))}
        )
    )
    with warehouse.staged(
        "velocity_hours", counts.withColumn("week", week)
    ) as new_counts:
        affected_day = F.explode(F.array(F.date_sub(day, 1), day, F.date_add(day, 1)))
        affected_keys = new_counts.select(
            "user_id", affected_day.alias("day")
        ).distinct()
        days, weeks = affected_keys.agg(
            *[F.collect_set(col.cast("string")) for col in (day, week)]
        ).first()
        hourly_table.compact(weeks)
        # A replayed batch appends identical counts again, so deduplicate on read.
        previous_counts = (
            hourly_table.read_partitions(weeks)
            .filter(day.isin(days) & (F.col(BATCH_ID) < batch_id))
            .join(affected_keys, ["user_id", "day"], "left_semi")
            .distinct()
        )
        combined_counts = previous_counts.unionByName(new_counts).withColumn(
            "is_new", F.col(BATCH_ID) == batch_id
        )
        writes = [
            partial(_upsert_alerts, combined_counts, warehouse, limit),
            partial(hourly_table.append, new_counts),
        ]
        run_concurrently(warehouse.spark, writes)


def _upsert_alerts(hours: DataFrame, warehouse: Warehouse, limit: int) -> None:
    with warehouse.staged(
        "velocity_alerts", _find_windows_over_limit(hours, limit)
    ) as alerts:
        alerts_table(warehouse).upsert(alerts, ALERT_KEYS)


def _find_windows_over_limit(hours: DataFrame, limit: int) -> DataFrame:
    """Return each user's windows that contain new hourly counts and exceed ``limit``.

    The input has one row per user, hour and batch, regardless of payment volume. Rows with too few
    payments in the surrounding hours are filtered out before exploding to one row per window.
    """
    hour, start = F.col("hour"), F.col("start")
    range_window = (
        Window.partitionBy("user_id")
        .orderBy(hour)
        .rangeBetween(-_MAX_WINDOW_OFFSET_HOURS, _MAX_WINDOW_OFFSET_HOURS)
    )
    return (
        hours.withColumn("around", F.sum("payments").over(range_window))
        .filter(F.col("around") > limit)
        .withColumn(
            "start", F.explode(F.sequence(hour - _MAX_WINDOW_OFFSET_HOURS, hour))
        )
        .groupBy("user_id", start)
        .agg(
            F.sum("payments").alias("txn_count"),
            money_sum("amount").alias("amount_sum"),
            F.bool_or("is_new").alias("is_touched"),
        )
        .filter(F.col("is_touched") & (F.col("txn_count") > limit))
        .withColumn("window_start", start_of_epoch_hour(start))
        .withColumn("window_end", start_of_epoch_hour(start + WINDOW_HOURS))
        .withColumn("yyyymm", month_number("window_start"))
    )
