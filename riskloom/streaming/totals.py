"""Streaming aggregates held in Spark's state store and upserted into warehouse tables.

Each micro-batch emits the full totals for the keys it updated, so the upserts are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.numbers import percent
from riskloom.functions.times import day_of
from riskloom.operators.shaping import union_by_name
from riskloom.plans.chargebacks.dashboard import exceeds_chargeback_limit
from riskloom.plans.mailings.campaigns import (
    COUNTS_SCHEMA,
    MONTHLY_KEYS,
    compute_monthly_counts,
)
from riskloom.session import cached
from riskloom.sources.warehouse import Table, Warehouse

# A few partitions suffice: the state is one row per day, and tasks pre-aggregate before the shuffle.
DAILY_STATE_PARTITIONS = 4

RATES_SCHEMA = """
    day date, transaction_count bigint, chargeback_count bigint, chargeback_rate double,
    alert boolean
"""


def campaigns_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "campaigns_monthly_live", COUNTS_SCHEMA, partition_by="year_month"
    )


def chargeback_rates_table(warehouse: Warehouse) -> Table:
    return warehouse.table("chargeback_rates_live", RATES_SCHEMA)


def track_campaigns(mailings_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain monthly campaign counts per account, including arbitrarily late mailings."""
    return _create_upsert_writer(
        compute_monthly_counts(mailings_df), campaigns_table(warehouse), MONTHLY_KEYS
    )


def track_chargeback_rates(
    payments_df: DataFrame, chargebacks_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain daily chargeback rates.

    The streams are unioned and aggregated rather than joined, so either can run ahead and the state
    is one row per day. A day is only emitted once it has a payment.
    """
    payment_days_df = payments_df.select(
        "transaction_id", day_of("created_at").alias("day")
    )
    chargeback_days_df = chargebacks_df.select(
        "chargeback_id", day_of("chargeback_date").alias("day")
    )
    rates_df = (
        union_by_name([payment_days_df.dropna(), chargeback_days_df.dropna()])
        .groupBy("day")
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            F.count("chargeback_id").alias("chargeback_count"),
        )
        .filter(F.col("transaction_count") > 0)
        .withColumn("chargeback_rate", percent("chargeback_count", "transaction_count"))
        .withColumn(
            "alert", exceeds_chargeback_limit("chargeback_count", "transaction_count")
        )
    )
    return _create_upsert_writer(rates_df, chargeback_rates_table(warehouse), ["day"])


def _create_upsert_writer(
    totals_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(batch_df, keys)

    return totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
