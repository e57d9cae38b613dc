"""Entry points for lineage and job health."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.clock import DEFAULT_AS_OF
from riskloom.plans.lineage.events import EventLog
from riskloom.plans.lineage.health import compute_job_health
from riskloom.plans.lineage.runs import (
    find_downstream_tables,
    parse_sql_runs,
    build_lineage_edges,
)
from riskloom.plans.lineage.value_tiers import build_value_mart
from riskloom.sources.landing import read_table
from riskloom.sources.warehouse import Warehouse


def sql_lineage_edges(
    spark: SparkSession, data_dir: str, skip_subqueries: bool = False
) -> DataFrame:
    """Return table-level lineage edges extracted from logged SQL statements."""
    return build_lineage_edges(_read_sql_runs(spark, data_dir, skip_subqueries))


def lineage_impact(
    spark: SparkSession, data_dir: str, skip_subqueries: bool = False
) -> DataFrame:
    """Return all downstream tables for each source table."""
    return find_downstream_tables(
        build_lineage_edges(_read_sql_runs(spark, data_dir, skip_subqueries))
    )


def lineage_run_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit a lineage event for each SQL run not yet in the event log, and return all events."""
    event_log = EventLog(Warehouse.open(spark, warehouse_dir), "sql_journal")
    event_log.add_runs(_read_sql_runs(spark, data_dir))
    return event_log.runs().withColumn("run_id", F.col("run_id").cast("bigint"))


def job_health_alerts(
    spark: SparkSession, data_dir: str, time_limit_seconds: int = 300
) -> DataFrame:
    """Return the failed and slow run counts and the alert level for each logged job."""
    return compute_job_health(
        _read_sql_runs(spark, data_dir), timedelta(seconds=time_limit_seconds)
    )


def value_tier_summary_etl(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the mart of recent payments by value tier, and return its daily summary."""
    payments, users = (
        read_table(spark, data_dir, name) for name in ("payments", "app_users")
    )
    return build_value_mart(
        payments, users, Warehouse.open(spark, warehouse_dir), as_of
    )


def _read_sql_runs(
    spark: SparkSession, data_dir: str, skip_subqueries: bool = False
) -> DataFrame:
    return parse_sql_runs(read_table(spark, data_dir, "activity_logs"), skip_subqueries)
