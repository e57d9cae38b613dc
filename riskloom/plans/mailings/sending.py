"""E-mail sending statistics for the last 30 days."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import DAY, timestamp_literal
from riskloom.sources.warehouse import Table, Warehouse

STATS_SCHEMA = """
    account_id bigint, emails_30d bigint, automation_emails_30d bigint, campaign_emails_30d bigint,
    transactional_emails_30d bigint, updated_at timestamp_ntz
"""

# Maps each reported mailing type to its column name in the platform totals.
_EMAIL_TYPES = {
    "automation": "automation",
    "campaign": "campaigns",
    "transactional": "transactional",
}


def stats_table(warehouse: Warehouse) -> Table:
    return warehouse.table("sending_stats_30d", STATS_SCHEMA)


def rebuild_account_stats(table: Table, mailings: DataFrame, now: datetime) -> None:
    """Overwrite ``table`` with per-account e-mail counts.

    Skip the write if there are no recently sent e-mails, which most likely means an upstream failure.
    """
    sent_df = _filter_recently_sent(mailings, now)
    if sent_df.isEmpty():
        return
    type_counts = [
        _count_with_type(email_type).alias(f"{email_type}_emails_30d")
        for email_type in _EMAIL_TYPES
    ]
    counts_df = sent_df.groupBy("account_id").agg(
        F.count("*").alias("emails_30d"), *type_counts
    )
    table.replace(counts_df.withColumn("updated_at", timestamp_literal(now)))


def compute_platform_totals(mailings: DataFrame, now: datetime) -> DataFrame:
    totals = [
        _count_with_type(email_type).alias(name)
        for email_type, name in _EMAIL_TYPES.items()
    ]
    return _filter_recently_sent(mailings, now).agg(*totals)


def _filter_recently_sent(mailings: DataFrame, now: datetime) -> DataFrame:
    is_recent = F.col("created_at") >= timestamp_literal(now - 30 * DAY)
    return mailings.filter((F.col("status") == "sent") & is_recent)


def _count_with_type(email_type: str) -> Column:
    return F.count_if(F.col("type") == email_type)
