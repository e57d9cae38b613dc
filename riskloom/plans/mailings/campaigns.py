"""Campaign counts by month."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.clock import previous_month_start
from riskloom.functions.numbers import percent_half_up
from riskloom.functions.times import DAY, timestamp_literal, month_of, in_date_range
from riskloom.sources.warehouse import Table, Warehouse

MONTHLY_KEYS = ("year_month", "account_id")
COUNTS_SCHEMA = """
    year_month date, account_id bigint, campaigns_total bigint, campaigns_sent bigint,
    campaigns_draft bigint, campaigns_scheduled bigint
"""

_STATUSES = ("sent", "draft", "scheduled")


def monthly_table(warehouse: Warehouse) -> Table:
    schema = f"{COUNTS_SCHEMA}, updated_at timestamp_ntz"
    return warehouse.table("campaigns_monthly", schema, partition_by="year_month")


def compute_monthly_counts(mailings: DataFrame) -> DataFrame:
    """Count campaigns per month and account, in total and by status. Also supports streaming input."""
    status_counts = [
        _count_with_status(status).alias(f"campaigns_{status}") for status in _STATUSES
    ]
    grouped = _select_campaigns(mailings).groupBy(*MONTHLY_KEYS)
    return grouped.agg(F.count("*").alias("campaigns_total"), *status_counts)


def merge_previous_month(
    warehouse: Warehouse, mailings: DataFrame, now: datetime
) -> None:
    """Recompute the last complete month's counts and upsert them into the monthly table.

    Only that month's partition is rewritten, in a single swap, so the merge is atomic.
    """
    start_date = previous_month_start(now)
    end_date = now.date().replace(day=1) - DAY
    counts_df = compute_monthly_counts(
        mailings.filter(in_date_range("created_at", start_date, end_date))
    )
    with warehouse.staged(
        "campaigns", counts_df.withColumn("updated_at", timestamp_literal(now))
    ) as staged_df:
        monthly_table(warehouse).upsert(staged_df, MONTHLY_KEYS)


def compute_monthly_trend(mailings: DataFrame) -> DataFrame:
    """Compute the sent count, month-over-month growth and completion rate for months with campaigns."""
    sent = F.col("total_sent")
    prev_sent = F.lag(sent).over(Window.orderBy("year_month"))
    return (
        _select_campaigns(mailings)
        .groupBy("year_month")
        .agg(
            F.count("*").alias("total_campaigns"),
            _count_with_status("sent").alias("total_sent"),
        )
        .withColumns(
            {
                "prev_month_sent": prev_sent,
                "growth_pct": percent_half_up(sent - prev_sent, prev_sent),
                "completion_rate": percent_half_up(sent, "total_campaigns"),
            }
        )
    )


def _select_campaigns(mailings: DataFrame) -> DataFrame:
    campaigns_df = mailings.filter(
        (F.col("type") == "campaign") & F.col("created_at").isNotNull()
    )
    return campaigns_df.withColumn("year_month", month_of("created_at"))


def _count_with_status(status: str) -> Column:
    return F.count_if(F.col("status") == status)
