"""A data mart of recent payments by value tier, built in three steps that each record lineage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import MONEY_TOTAL, money_mean
from riskloom.functions.rules import first_match
from riskloom.functions.times import DAY, day_of, timestamp_literal
from riskloom.operators.joins import lookup_join
from riskloom.plans.lineage.events import EventLog
from riskloom.sources.warehouse import Warehouse

STAGING_TABLE = "stg_recent_payments"
FACT_TABLE = "fct_recent_payments"
SUMMARY_TABLE = "daily_value_summary"

# Exclusive lower bound on the payment amount for each tier.
VALUE_TIERS = {"high_value": 1000, "medium_value": 100}

_FACT_COLUMN_LINEAGE = {
    "transaction_id": [f"{STAGING_TABLE}.transaction_id"],
    "value_tier": [f"{STAGING_TABLE}.amount"],
}


def event_log(warehouse: Warehouse) -> EventLog:
    return EventLog(warehouse, "value_tiers")


def build_value_mart(
    payments: DataFrame, users: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Overwrite the staging, fact and summary tables, and return the published summary."""
    lineage = event_log(warehouse)
    with lineage.step(
        "stage_recent_payments", ["payments", "app_users"], STAGING_TABLE
    ):
        staged_payments = warehouse.publish(
            STAGING_TABLE, _stage_recent_payments(payments, users, as_of)
        )
    with lineage.step(
        "assign_value_tiers", [STAGING_TABLE], FACT_TABLE, _FACT_COLUMN_LINEAGE
    ):
        facts = warehouse.publish(FACT_TABLE, _with_tiers(staged_payments, as_of))
    with lineage.step("summarize_value_tiers", [FACT_TABLE], SUMMARY_TABLE):
        return warehouse.publish(SUMMARY_TABLE, _build_daily_summary(facts))


def _stage_recent_payments(
    payments: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    recent_payments = payments.filter(
        F.col("created_at") >= timestamp_literal(as_of.date() - DAY)
    )
    user_lookup = users.select(
        "user_id",
        F.col("email").alias("user_email"),
        F.col("signup_country").alias("user_country"),
    )
    payment_columns = (
        "transaction_id",
        "user_id",
        "amount",
        "currency",
        "status",
        "created_at",
    )
    return lookup_join(recent_payments, user_lookup, "user_id").select(
        *payment_columns, "user_email", "user_country"
    )


def _with_tiers(staged_payments: DataFrame, as_of: datetime) -> DataFrame:
    tier_rules = {
        tier: F.col("amount") > threshold for tier, threshold in VALUE_TIERS.items()
    }
    return staged_payments.withColumns(
        {
            "value_tier": first_match(tier_rules, "low_value"),
            "_etl_loaded_at": timestamp_literal(as_of),
        }
    )


def _build_daily_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        day_of("created_at").alias("day"), "user_country", "value_tier"
    ).agg(
        F.count("*").alias("transaction_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        money_mean("amount").alias("avg_amount"),
    )
