"""Build the four fraud marts and run data quality checks on the published tables."""

from collections import ChainMap
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import or_zero
from riskloom.functions.rules import translate
from riskloom.operators.constraints import (
    AcceptedValues,
    ForeignKey,
    NotNull,
    Unique,
    find_violations,
    summarize_violations,
)
from riskloom.operators.shaping import union_by_name
from riskloom.plans.fraud.devices import build_device_dimension
from riskloom.plans.fraud.facts import build_fraud_event_facts, build_transaction_facts
from riskloom.plans.fraud.staging import FraudSources
from riskloom.plans.fraud.users import RISK_TIERS, build_user_dimension
from riskloom.session import run_concurrently
from riskloom.sources.warehouse import Warehouse

VIOLATIONS_TABLE = "fraud_mart_violations"
TEST_RESULTS_TABLE = "fraud_mart_tests"

MART_KEYS = {
    "fct_transactions": "transaction_id",
    "fct_fraud_events": "fraud_event_id",
    "dim_users": "user_id",
    "dim_devices": "device_id",
}

# Accepted values that downstream consumers of the dimensions rely on.
USER_SEGMENTS = ("fraudster", "high_risk", "suspicious_new", "trusted", "standard")
TRUST_TIERS = ("trusted", "suspicious", "untrusted", "unknown")

MART_CONSTRAINTS = (
    *[
        constraint(mart, key)
        for mart, key in MART_KEYS.items()
        for constraint in (Unique, NotNull)
    ],
    NotNull("fct_transactions", "user_id"),
    ForeignKey("fct_transactions", "user_id", "dim_users", "user_id"),
    AcceptedValues("fct_transactions", "risk_tier", RISK_TIERS),
    AcceptedValues("dim_users", "risk_tier", RISK_TIERS),
    AcceptedValues("dim_users", "user_segment", USER_SEGMENTS),
    AcceptedValues("dim_devices", "trust_tier", TRUST_TIERS),
)


def build_marts(
    sources: FraudSources, warehouse: Warehouse, as_of_date: date
) -> dict[str, DataFrame]:
    """Overwrite the four marts, including detail columns, and return the published tables.

    Fact tables are partitioned by month. ``fct_transactions`` depends on the published
    ``dim_users``, so those two run in sequence while the other two are built concurrently.
    """

    def publish(
        name: str, df: DataFrame, by_month_of: str | None = None
    ) -> dict[str, DataFrame]:
        return {name: warehouse.publish(name, df, by_month_of)}

    def publish_users_and_transactions() -> dict[str, DataFrame]:
        users = publish(
            "dim_users", build_user_dimension(sources, as_of_date, detailed=True)
        )
        transactions = build_transaction_facts(
            sources, users["dim_users"], detailed=True
        )
        return users | publish("fct_transactions", transactions, "created_at")

    tasks = [
        publish_users_and_transactions,
        lambda: publish("dim_devices", build_device_dimension(sources)),
        lambda: publish(
            "fct_fraud_events", build_fraud_event_facts(sources), "detected_at"
        ),
    ]
    return dict(ChainMap(*run_concurrently(warehouse.spark, tasks)))


def validate_marts(marts: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Check ``MART_CONSTRAINTS`` and return one summary row per mart.

    Violating values are written to ``VIOLATIONS_TABLE`` and per-test results to
    ``TEST_RESULTS_TABLE``. Failed tests are reported without raising an exception.
    """
    violations = warehouse.publish(
        VIOLATIONS_TABLE, find_violations(marts, MART_CONSTRAINTS)
    )
    results = warehouse.publish(
        TEST_RESULTS_TABLE, summarize_violations(violations, MART_CONSTRAINTS)
    )
    row_counts = [
        mart.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, mart in marts.items()
    ]
    column_name = F.col("column_name")
    test_name = F.col("test_name")
    is_key = column_name == translate("table_name", MART_KEYS)

    def sum_if(measure: str, condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col(measure))))

    return (
        union_by_name([results, *row_counts])
        .groupBy(F.col("table_name").alias("mart"))
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_if("failures", is_key & (test_name == NotNull.test_name)).alias(
                "null_keys"
            ),
            sum_if("failures", is_key & (test_name == Unique.test_name)).alias(
                "repeated_keys"
            ),
            sum_if("failing_rows", ~is_key & (column_name == "user_id")).alias(
                "bad_users"
            ),
            F.every("passed").alias("tests_passed"),
        )
    )
