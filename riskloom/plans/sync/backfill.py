"""Chunked backfills of a date range, resumable from a progress log."""

import time
import uuid
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.clock import date_range, utc_now
from riskloom.functions.json_values import as_integer, as_text
from riskloom.functions.times import (
    calendar_days,
    day_of,
    in_date_range,
    parse_iso_date,
)
from riskloom.operators.shaping import top_n_per_group
from riskloom.plans.activity.journal import parse_journal_entries
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.warehouse import Table, Warehouse

MAX_DAYS = 30
MAX_ERROR_LENGTH = 1_000

IN_PROGRESS = "in_progress"
COMPLETED = "completed"
FAILED = "failed"
SIMULATED = "simulated"

LOG_SCHEMA = """
    backfill_id string, table_name string, start_date date, end_date date, chunk_days int,
    status string, chunk_index int, rows_affected bigint, error_message string,
    logged_at timestamp_ntz, entry_id bigint
"""


class Chunk(NamedTuple):
    chunk_index: int
    chunk_start: date
    chunk_end: date


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range, split into chunks of ``chunk_days`` days."""

    start: date
    end: date
    chunk_days: int = 7

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def checked(self, today: date, max_days: int = MAX_DAYS) -> "DayRange":
        """Return this range if it is valid for a backfill; otherwise raise ``ValueError``."""
        violations = {
            "its start must be on or before its end": self.days < 1,
            "it reaches into the future": self.end > today,
            f"it exceeds {max_days} days": self.days > max_days,
            "a chunk needs at least one day": self.chunk_days < 1,
        }
        if errors := [
            message for message, is_violated in violations.items() if is_violated
        ]:
            raise ValueError(
                f"Cannot backfill {self.start} to {self.end}: {'; '.join(errors)}."
            )
        return self

    def chunks(self) -> list[Chunk]:
        days = date_range(self.start, self.end)
        batches = (
            days[i : i + self.chunk_days] for i in range(0, self.days, self.chunk_days)
        )
        return [
            Chunk(index, batch[0], batch[-1]) for index, batch in enumerate(batches, 1)
        ]

    def chunk_of(self, day: Column) -> Column:
        """Return the 1-based index of the chunk containing ``day``, or null if out of range."""
        index = F.floor(calendar_days(F.lit(self.start), day) / self.chunk_days) + 1
        return F.when(day.between(self.start, self.end), index.cast("int"))


def log_table(warehouse: Warehouse, table_name: str) -> Table:
    return warehouse.table(f"backfill_log/{table_name}", LOG_SCHEMA)


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_of("created_at"))


def plan_chunks(
    table_name: str, source_df: DataFrame, day_range: DayRange
) -> DataFrame:
    """Dry-run a backfill: return the row count of each chunk without writing anything."""
    counts_df = (
        source_df.filter(in_date_range("created_at", day_range.start, day_range.end))
        .groupBy(day_range.chunk_of(day_of("created_at")).alias("chunk_index"))
        .agg(F.count("*").alias("row_count"))
    )
    return _build_chunk_report(table_name, day_range, counts_df, SIMULATED)


@dataclass(frozen=True)
class Backfill:
    """Backfills a warehouse table partitioned by ``day``, the date of ``created_at``."""

    table_name: str
    target: Table
    log: Table

    @classmethod
    def of(
        cls, warehouse: Warehouse, table_name: str, source_schema: StructType
    ) -> "Backfill":
        schema = StructType(list(source_schema)).add("day", "date")
        target = warehouse.table(table_name, schema, partition_by="day")
        return cls(table_name, target, log_table(warehouse, table_name))

    def run(self, source_df: DataFrame, day_range: DayRange) -> DataFrame:
        """Overwrite the partitions in ``day_range`` from the source and return a per-chunk report.

        If the latest backfill of the same range is incomplete, resume after its last loaded chunk.
        """
        backfill_id, row_counts = self._unfinished(day_range)

        def log_status(
            status, chunk_index=None, rows_affected=None, error=None
        ) -> None:
            entry = (
                backfill_id,
                self.table_name,
                day_range.start,
                day_range.end,
                day_range.chunk_days,
                status,
            )
            entry += (chunk_index, rows_affected, error, utc_now(), time.time_ns())
            self.log.append(create_local_dataframe(self.log.spark, [entry], LOG_SCHEMA))

        log_status(IN_PROGRESS)
        try:
            for chunk in day_range.chunks():
                if chunk.chunk_index not in row_counts:
                    row_counts[chunk.chunk_index] = self._reload(source_df, chunk)
                    log_status(
                        IN_PROGRESS, chunk.chunk_index, row_counts[chunk.chunk_index]
                    )
        except Exception as exc:
            log_status(FAILED, error=str(exc)[:MAX_ERROR_LENGTH])
            raise
        log_status(COMPLETED, rows_affected=sum(row_counts.values()))
        counts_df = create_local_dataframe(
            self.log.spark, row_counts.items(), "chunk_index int, row_count bigint"
        )
        return _build_chunk_report(self.table_name, day_range, counts_df, COMPLETED)

    def _reload(self, source_df: DataFrame, chunk: Chunk) -> int:
        _, start_date, end_date = chunk
        days = date_range(start_date, end_date)
        existing_partitions = set(self.target.partitions()).intersection(map(str, days))
        chunk_df = with_day(
            source_df.filter(in_date_range("created_at", start_date, end_date))
        )
        self.target.replace_partitions(chunk_df, existing_partitions)
        return self.target.read_partitions(days).count()

    def _unfinished(self, day_range: DayRange) -> tuple[str, dict[int, int]]:
        """Return the resumed or new backfill id and the row counts of its completed chunks."""
        attempts_df = self.log.read().filter(
            (F.col("start_date") == day_range.start)
            & (F.col("end_date") == day_range.end)
            & (F.col("chunk_days") == day_range.chunk_days)
        )
        latest_entry = attempts_df.orderBy(F.desc("entry_id")).first()
        if latest_entry is None or latest_entry.status == COMPLETED:
            return f"{self.table_name}-{uuid.uuid4().hex[:12]}", {}
        entries_df = attempts_df.filter(
            F.col("backfill_id") == latest_entry.backfill_id
        )
        completed_chunks_df = entries_df.select("chunk_index", "rows_affected").dropna()
        return latest_entry.backfill_id, dict(completed_chunks_df.collect())


def parse_journal_backfills(activity_df: DataFrame) -> DataFrame:
    """Parse other jobs' backfill entries from the activity log into backfill log columns."""
    text_fields = ("backfill_id", "table_name", "status", "error_message")
    date_fields = ("start_date", "end_date")
    entries_df = parse_journal_entries(
        activity_df, "backfill_status", (*text_fields, *date_fields, "rows_affected")
    )
    return entries_df.select(
        *[as_text(name).alias(name) for name in text_fields],
        *[parse_iso_date(as_text(name)).alias(name) for name in date_fields],
        as_integer("rows_affected").alias("rows_affected"),
        F.col("created_at").alias("logged_at"),
        F.col("id").alias("entry_id"),
    ).dropna(subset=["backfill_id", "table_name", "status", "logged_at"])


def get_recent_backfills(entries_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` backfills for each table.

    A backfill's parameters come from its first log entry and its outcome from its last.
    """
    sort_key = F.struct("logged_at", "entry_id")
    started_at = F.col("logged_at").alias("started_at")
    request = F.struct("table_name", "start_date", "end_date", started_at)
    outcome = F.struct("status", "rows_affected", "error_message", "logged_at")
    backfills_df = (
        entries_df.groupBy("backfill_id")
        .agg(
            F.min_by(request, sort_key).alias("request"),
            F.max_by(outcome, sort_key).alias("outcome"),
        )
        .select("backfill_id", "request.*", "outcome.*")
    )
    latest_df = top_n_per_group(
        backfills_df, "table_name", count, [F.desc("started_at"), "backfill_id"]
    )
    return latest_df.select(
        "backfill_id",
        "table_name",
        "position",
        "start_date",
        "end_date",
        "status",
        "rows_affected",
        F.substring("error_message", 1, MAX_ERROR_LENGTH).alias("error_message"),
        "started_at",
        F.when(F.col("status").isin(COMPLETED, FAILED), F.col("logged_at")).alias(
            "completed_at"
        ),
    )


def _build_chunk_report(
    table_name: str, day_range: DayRange, counts_df: DataFrame, status: str
) -> DataFrame:
    schema = "target_table string, chunk_index int, chunk_start date, chunk_end date"
    chunks = [(table_name, *chunk) for chunk in day_range.chunks()]
    summary_columns = {
        "total_rows": F.sum("row_count").over(Window.partitionBy("target_table")),
        "total_days": F.lit(day_range.days),
        "status": F.lit(status),
    }
    return (
        create_local_dataframe(counts_df.sparkSession, chunks, schema)
        .join(counts_df, "chunk_index", "left")
        .fillna(0, ["row_count"])
        .select("target_table", *Chunk._fields, "row_count")
        .withColumns(summary_columns)
    )
