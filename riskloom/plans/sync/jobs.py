"""Entry points for running incremental syncs and backfills and inspecting their results."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.clock import DEFAULT_AS_OF
from riskloom.functions.json_values import serialize_nested_columns
from riskloom.functions.times import DAY
from riskloom.operators.shaping import union_by_name
from riskloom.plans.activity.reports import filter_recent_events
from riskloom.plans.sync import backfill, control, incremental
from riskloom.sources.jdbc import JdbcConfig
from riskloom.sources.landing import read_table
from riskloom.sources.warehouse import Warehouse

BACKFILL_TABLES = ("payments", "app_users", "activity_logs")


def activity_log_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    first_day: date = incremental.FIRST_DAY,
    days_per_step: int | None = None,
) -> DataFrame:
    """Archive the complete days of the activity log that are not archived yet.

    Returns the full archive. An interrupted run is safe to restart.
    """
    archive = incremental.activity_archive(Warehouse.open(spark, warehouse_dir))
    watermarks = archive.open_days(first_day, as_of.date() - DAY)
    archive.run(_read_activity(spark, data_dir), watermarks, days_per_step)
    return archive.target.read().drop("yyyymm")


def activity_log_olap_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    first_day: date = incremental.FIRST_DAY,
) -> DataFrame:
    """Load new and late-arriving activity into the time-sorted table and return a daily report."""
    timeline = incremental.activity_timeline(Warehouse.open(spark, warehouse_dir))
    watermarks = timeline.open_days(first_day, as_of.date() - DAY)
    timeline.run(_read_activity(spark, data_dir), watermarks)
    return timeline.daily_report(watermarks)


def database_table_sync(
    spark: SparkSession,
    database: JdbcConfig,
    table: str,
    warehouse_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    first_day: date = incremental.FIRST_DAY,
    take_late_rows: bool = False,
) -> DataFrame:
    """Sync the new complete days of a database table to the warehouse and return a daily report.

    The table must have an increasing integer ``id`` and a ``created_at`` column.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    schema = database.schema(spark, table).toDDL()
    table_sync = incremental.IncrementalCopy.into(
        warehouse, table, schema, not take_late_rows
    )
    if watermarks := table_sync.open_days(first_day, as_of.date() - DAY):
        table_sync.run(
            database.read_table(spark, table, created_from=min(watermarks)), watermarks
        )
    return table_sync.daily_report(watermarks)


def database_table_export(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    database: JdbcConfig,
    target: str,
) -> DataFrame:
    """Append a warehouse table to a database table and return the exported rows."""
    export_df = serialize_nested_columns(
        Warehouse.open(spark, warehouse_dir).existing_table(table).read()
    )
    database.append(export_df, target)
    return export_df


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    table: str,
    start_date: date,
    end_date: date,
    chunk_days: int = 7,
    dry_run: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill a date range from a landing table to the warehouse and return a per-chunk report."""
    day_range = backfill.DayRange(start_date, end_date, chunk_days).checked(
        as_of.date()
    )
    source_df = read_table(spark, data_dir, table)
    if dry_run:
        return backfill.plan_chunks(table, source_df, day_range)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return backfill.Backfill.of(warehouse, table, source_df.schema).run(
        source_df, day_range
    )


def backfill_dry_run(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = BACKFILL_TABLES,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 1, 30),
    chunk_days: int = 7,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the planned backfill chunks and their row counts for each table in ``tables``."""
    day_range = backfill.DayRange(start_date, end_date, chunk_days).checked(
        as_of.date()
    )
    return union_by_name(
        backfill.plan_chunks(name, read_table(spark, data_dir, name), day_range)
        for name in tables
    )


def backfill_history(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each table's latest backfills in the journal, with their status."""
    return backfill.get_recent_backfills(
        backfill.parse_journal_backfills(_read_activity(spark, data_dir)), count
    )


def sync_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current watermark and finished flag for each table and day in the journal."""
    return control.flag_dashboard_days(_read_journal_states(spark, data_dir))


def sync_recent_checkpoints(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Return the journal checkpoints from the last ``days`` days, for monitoring syncs."""
    return control.parse_journal_checkpoints(
        filter_recent_events(_read_activity(spark, data_dir), as_of.date(), days)
    )


def sync_next_date(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    revisit_unfinished: bool = False,
) -> DataFrame:
    """Return the next sync date for each table in the journal."""
    return control.get_next_sync_dates(
        _read_journal_states(spark, data_dir), as_of.date(), revisit_unfinished
    )


def sync_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skipped sync dates for each table in the journal."""
    return control.find_missing_days(_read_journal_states(spark, data_dir))


def sync_stalled(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return unfinished days whose latest journal checkpoint is over 24 hours old."""
    return control.find_stalled_days(_read_journal_states(spark, data_dir), as_of)


def warehouse_sync_status(
    spark: SparkSession, warehouse_dir: str, table: str
) -> DataFrame:
    """Return a table's per-day sync progress from this library's own control log."""
    log = control.ControlLog.of(Warehouse.open(spark, warehouse_dir), table)
    return control.flag_dashboard_days(log.states())


def warehouse_backfill_history(
    spark: SparkSession, warehouse_dir: str, table: str, count: int = 10
) -> DataFrame:
    """Return a table's latest backfills and their status from this library's own backfill log."""
    log = backfill.log_table(Warehouse.open(spark, warehouse_dir), table)
    return backfill.get_recent_backfills(log.read(), count)


def warehouse_query(
    spark: SparkSession, warehouse_dir: str, tables: Sequence[str], sql: str
) -> DataFrame:
    """Register warehouse ``tables`` as temporary views of the same name and run ``sql``."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    for name in tables:
        warehouse.existing_table(name).read().createOrReplaceTempView(name)
    return spark.sql(sql)


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_logs")


def _read_journal_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.get_latest_day_states(
        control.parse_journal_checkpoints(_read_activity(spark, data_dir))
    )
