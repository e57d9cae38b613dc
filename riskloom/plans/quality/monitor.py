"""Scheduled monitoring: run the configured checks, then record the results and the alert decision."""

from collections import Counter
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.plans.quality.checks import QualityChecker
from riskloom.plans.quality.expectations import QualityPolicy, TableExpectations
from riskloom.session import run_concurrently
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.warehouse import Table, Warehouse

PASSED = "passed"
WARNING = "warning"
FAILED = "failed"

RESULTS_SCHEMA = """
    checked_at timestamp_ntz, table_name string, check_name string, status string,
    details array<string>, success_rate double, decision string
"""
ALERTS_SCHEMA = """
    checked_at timestamp_ntz, decision string, passed bigint, failed bigint, warnings bigint,
    success_rate double, problems array<string>
"""


class CheckResult(NamedTuple):
    table_name: str
    check_name: str
    status: str
    details: list[str]


def results_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quality_results", RESULTS_SCHEMA)


def alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quality_alerts", ALERTS_SCHEMA)


def run_checks(inspector: QualityChecker, policy: QualityPolicy) -> list[CheckResult]:
    """Run all configured checks concurrently. A Spark error fails only the check that raised it."""
    checks = [
        partial(_run_check, inspector, table, name)
        for table in policy.tables
        for name in table.checks
    ]
    return run_concurrently(inspector.spark, checks)


def record_run(
    inspector: QualityChecker, check_results: list[CheckResult], warehouse: Warehouse
) -> DataFrame:
    """Append the check results and one alert for the highest severity; return the appended results."""
    status_counts = Counter(result.status for result in check_results)
    # Warnings are excluded from the rate; the epsilon avoids division by zero if every check warns.
    success_rate = round(
        100
        * status_counts[PASSED]
        / (status_counts[PASSED] + status_counts[FAILED] + 0.001),
        2,
    )
    alerts = {FAILED: "alert_failures", WARNING: "alert_warnings"}
    decision = next(
        (alert for status, alert in alerts.items() if status_counts[status]),
        "all_passed",
    )

    rows = [
        (inspector.now, *result, success_rate, decision) for result in check_results
    ]
    results_df = create_local_dataframe(inspector.spark, rows, RESULTS_SCHEMA)
    results_table(warehouse).append(results_df.coalesce(1))
    problems = [
        f"{table} {check}: {detail}"
        for table, check, _, details in check_results
        for detail in details
    ]
    counts = (status_counts[PASSED], status_counts[FAILED], status_counts[WARNING])
    alert = (inspector.now, decision, *counts, success_rate, problems)
    alerts_table(warehouse).append(
        create_local_dataframe(inspector.spark, [alert], ALERTS_SCHEMA)
    )
    return results_df


def _run_check(
    inspector: QualityChecker, table: TableExpectations, name: str
) -> CheckResult:
    try:
        details = sorted(
            detail for (detail,) in _CHECK_FUNCTIONS[name](inspector, table).collect()
        )
    except (PySparkException, Py4JJavaError) as error:
        return CheckResult(
            table.name, name, FAILED, [f"could not run: {str(error).splitlines()[0]}"]
        )
    # Value violations only need review; all other violations break downstream jobs.
    severity = WARNING if name == "values" else FAILED
    return CheckResult(table.name, name, severity if details else PASSED, details)


def _describe_schema_violations(
    inspector: QualityChecker, table: TableExpectations
) -> DataFrame:
    actual = F.coalesce("actual_type", "outcome")
    violations_df = inspector.schema(table).filter(F.col("outcome") != "ok")
    return violations_df.select(
        F.format_string(
            "%s should be %s but is %s", "column_name", "expected_type", actual
        )
    )


def _describe_freshness_violations(
    inspector: QualityChecker, table: TableExpectations
) -> DataFrame:
    stale_message = F.format_string(
        "newest row is %d hours old, limit %d", "hours_old", "max_hours"
    )
    message = F.when(F.col("hours_old").isNull(), "no usable time column").otherwise(
        stale_message
    )
    return inspector.freshness(table).filter(~F.col("passed")).select(message)


def _describe_value_violations(
    inspector: QualityChecker, table: TableExpectations
) -> DataFrame:
    message = F.format_string(
        "%s fails its %s check in %d rows", "column_name", "check_type", "bad_rows"
    )
    return inspector.values(table).filter(~F.col("passed")).select(message)


def _describe_uniqueness_violations(
    inspector: QualityChecker, table: TableExpectations
) -> DataFrame:
    totals_df = inspector.duplicates(table, compare_rows=False).agg(
        F.count("*").alias("keys"), F.sum("row_count").alias("rows")
    )
    message = F.format_string("%d keys are repeated, in %d rows", "keys", "rows")
    return totals_df.filter(F.col("keys") > 0).select(message)


def _describe_referential_violations(
    inspector: QualityChecker, table: TableExpectations
) -> DataFrame:
    message = F.format_string(
        "%s is not in %s in %d rows", "column_name", "parent", "orphan_rows"
    )
    return inspector.orphans(table).filter(~F.col("passed")).select(message)


# Each function returns its check's violation messages, at most one row per configured expectation.
_CHECK_FUNCTIONS = {
    "schema": _describe_schema_violations,
    "freshness": _describe_freshness_violations,
    "values": _describe_value_violations,
    "duplicates": _describe_uniqueness_violations,
    "referential": _describe_referential_violations,
}
