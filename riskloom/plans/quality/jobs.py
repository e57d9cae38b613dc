"""Entry points for the scheduled data quality run and the detailed per-check reports."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.clock import DEFAULT_AS_OF
from riskloom.operators.shaping import union_by_name
from riskloom.plans.quality.checks import QualityChecker
from riskloom.plans.quality.expectations import (
    DEFAULT_POLICY,
    QualityPolicy,
    TableExpectations,
)
from riskloom.plans.quality.monitor import record_run, run_checks
from riskloom.sources.landing import read_as_stored
from riskloom.sources.warehouse import Warehouse


def data_quality_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the configured checks, record their details and one alert, and return their statuses."""
    checker = _create_checker(spark, data_dir, as_of)
    check_results = run_checks(checker, policy)
    results_df = record_run(
        checker, check_results, Warehouse.open(spark, warehouse_dir)
    )
    return results_df.drop("checked_at", "details")


def schema_check(
    spark: SparkSession, data_dir: str, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the expected column types with the stored schema."""
    return _check_all_tables(_create_checker(spark, data_dir).schema, policy)


def freshness_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Report the age of the latest row in each monitored table."""
    return _check_all_tables(_create_checker(spark, data_dir, as_of).freshness, policy)


def value_checks(
    spark: SparkSession, data_dir: str, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report null rates, min/max values and invalid values for the monitored columns."""
    return _check_all_tables(_create_checker(spark, data_dir).values, policy)


def duplicate_keys(
    spark: SparkSession, data_dir: str, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report duplicate keys with their total and distinct row counts."""
    return _check_all_tables(_create_checker(spark, data_dir).duplicates, policy)


def orphan_keys(
    spark: SparkSession, data_dir: str, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the orphaned rows for each foreign key."""
    return _check_all_tables(_create_checker(spark, data_dir).orphans, policy)


def _create_checker(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> QualityChecker:
    return QualityChecker(spark, partial(read_as_stored, spark, data_dir), now)


def _check_all_tables(
    check: Callable[[TableExpectations], DataFrame], policy: QualityPolicy
) -> DataFrame:
    return union_by_name(map(check, policy.tables))
