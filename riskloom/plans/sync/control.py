"""Append-only control log of per-day checkpoints for incremental syncs."""

import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.clock import utc_now
from riskloom.functions.json_values import as_boolean, as_integer, as_text
from riskloom.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    parse_iso_date,
    whole_periods,
)
from riskloom.operators.shaping import per_day
from riskloom.plans.activity.journal import parse_journal_entries
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.warehouse import Table, Warehouse

CHECKPOINT_SCHEMA = """
    table_name string, sync_date date, last_max_id bigint, is_finished boolean,
    synced_at timestamp_ntz, entry_id bigint
"""

DASHBOARD_DAYS = 10


class SyncProgress(NamedTuple):
    sync_date: date
    last_max_id: int
    is_finished: bool


@dataclass(frozen=True)
class ControlLog:
    """Control log for one target table. Each table has its own so syncs can run concurrently."""

    table_name: str
    entries: Table

    @classmethod
    def of(cls, warehouse: Warehouse, table_name: str) -> "ControlLog":
        return cls(
            table_name, warehouse.table(f"sync_control/{table_name}", CHECKPOINT_SCHEMA)
        )

    def states(self) -> DataFrame:
        return get_latest_day_states(self.entries.read())

    def progress(self, start_date: date, end_date: date) -> dict[date, SyncProgress]:
        """Return the latest state of each checkpointed day in the inclusive date range."""
        states_df = self.states().filter(
            F.col("sync_date").between(start_date, end_date)
        )
        return {
            row.sync_date: SyncProgress(*row)
            for row in states_df.select(*SyncProgress._fields).collect()
        }

    def record(self, checkpoints: Iterable[SyncProgress]) -> None:
        """Append ``checkpoints`` to the log. A day's latest checkpoint supersedes earlier ones."""
        now = utc_now()
        rows = [
            (self.table_name, *checkpoint, now, entry_id)
            for entry_id, checkpoint in enumerate(checkpoints, time.time_ns())
        ]
        if rows:
            df = create_local_dataframe(self.entries.spark, rows, CHECKPOINT_SCHEMA)
            self.entries.append(df.coalesce(1))


def parse_journal_checkpoints(activity_df: DataFrame) -> DataFrame:
    """Parse other jobs' checkpoints from the activity log into the control log schema.

    Checkpoints with any null field are dropped.
    """
    fields = ("table_name", "sync_date", "last_max_id", "is_finished")
    entries_df = parse_journal_entries(activity_df, "sync_checkpoint", fields)
    return entries_df.select(
        as_text("table_name").alias("table_name"),
        parse_iso_date(as_text("sync_date")).alias("sync_date"),
        as_integer("last_max_id").alias("last_max_id"),
        as_boolean("is_finished").alias("is_finished"),
        F.col("created_at").alias("synced_at"),
        F.col("id").alias("entry_id"),
    ).dropna()


def get_latest_day_states(checkpoints_df: DataFrame) -> DataFrame:
    """Return the latest checkpoint per table and day, with the total count in ``checkpoints``.

    The result has at most one row per table and calendar day, regardless of log volume.
    """
    state = F.struct("last_max_id", "is_finished", "synced_at")
    return (
        checkpoints_df.groupBy("table_name", "sync_date")
        .agg(
            F.max_by(state, F.struct("synced_at", "entry_id")).alias("state"),
            F.count("*").alias("checkpoints"),
        )
        .select("table_name", "sync_date", "state.*", "checkpoints")
    )


def flag_dashboard_days(states_df: DataFrame) -> DataFrame:
    """Add an ``on_board`` flag marking each table's latest ``DASHBOARD_DAYS`` sync dates."""
    recency_rank = F.row_number().over(
        Window.partitionBy("table_name").orderBy(F.desc("sync_date"))
    )
    return states_df.withColumn("on_board", recency_rank <= DASHBOARD_DAYS)


def find_missing_days(states_df: DataFrame) -> DataFrame:
    """Return each missing day between a table's first and last sync dates, with its gap bounds."""
    gaps_df = _with_gaps(states_df).select("table_name", "gap_start", "gap_end")
    missing_days_df = per_day(
        gaps_df, F.col("gap_start"), F.col("gap_end"), "missing_date"
    )
    return missing_days_df.select("table_name", "missing_date", "gap_start", "gap_end")


def get_next_sync_dates(
    states_df: DataFrame, today: date, revisit_unfinished: bool = False
) -> DataFrame:
    """Return each table's next sync date, the reason for it, and the id to resume after.

    The date is the start of the first gap, else the last day if unfinished, else the following
    day. The latter two must be before ``today``. With ``revisit_unfinished``, an earlier
    unfinished day also qualifies.
    """
    day = F.col("sync_date")
    is_last = F.col("gap_end").isNull()
    should_resume = (
        ~F.col("is_finished") & (day < today) & (is_last | F.lit(revisit_unfinished))
    )
    has_gap = F.col("gap_start") <= F.col("gap_end")
    rules = (
        (should_resume, day, "unfinished", F.col("last_max_id")),
        (has_gap, F.col("gap_start"), "gap", F.lit(0)),
        (
            is_last & (F.col("gap_start") < today),
            F.col("gap_start"),
            "new_day",
            F.lit(0),
        ),
    )
    candidates = [
        F.when(
            condition,
            F.struct(
                start.alias("day"),
                F.lit(reason).alias("reason"),
                watermark.alias("mark"),
            ),
        )
        for condition, start, reason, watermark in rules
    ]
    earliest = F.min(F.coalesce(*candidates))
    return (
        _with_gaps(states_df)
        .groupBy("table_name")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            earliest["day"].alias("next_date"),
            F.coalesce(earliest["reason"], F.lit("done")).alias("reason"),
            earliest["mark"].alias("resume_after_id"),
        )
    )


def find_stalled_days(
    states_df: DataFrame, now: datetime, stall_threshold: timedelta = DAY
) -> DataFrame:
    """Return unfinished days whose latest checkpoint is older than ``stall_threshold``."""
    is_stalled = ~F.col("is_finished") & (
        F.col("synced_at") < timestamp_literal(now - stall_threshold)
    )
    return states_df.filter(is_stalled).select(
        "table_name",
        "sync_date",
        "last_max_id",
        "synced_at",
        whole_periods("synced_at", timestamp_literal(now), HOUR).alias("hours_stalled"),
    )


def _with_gaps(states_df: DataFrame) -> DataFrame:
    """Add the bounds of the gap before the table's next sync date; the last ``gap_end`` is null."""
    next_sync_date = F.lead("sync_date").over(
        Window.partitionBy("table_name").orderBy("sync_date")
    )
    return states_df.withColumns(
        {
            "gap_start": F.date_add("sync_date", 1),
            "gap_end": F.date_sub(next_sync_date, 1),
        }
    )
