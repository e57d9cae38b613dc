"""Exactly-once incremental loads from append-only sources, handling restarts and late rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.clock import date_range
from riskloom.functions.json_values import serialize_nested_columns
from riskloom.functions.times import (
    DAY,
    day_of,
    timestamp_literal,
    month_number,
    in_date_range,
)
from riskloom.plans.sync.control import ControlLog, SyncProgress
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.warehouse import Table, Warehouse

# Maps each pending day to its highest checkpointed id, or None if it has no checkpoint.
Watermarks = Mapping[date, int | None]

FIRST_DAY = date(2023, 1, 1)

# Schema of the activity log in the warehouse.
ACTIVITY_SCHEMA = """
    id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, event_name string,
    event_type string, user_id bigint, entity_id bigint, entity_type string, properties string,
    session_id string
"""


@dataclass(frozen=True)
class IncrementalCopy:
    """Copies rows with a unique, increasing ``id`` into a table partitioned by ``yyyymm``.

    Rows are assigned to days by ``created_at``. With ``closes_days``, a day is marked finished
    once it has been copied. Otherwise, each run picks up rows that arrived since the previous run.
    """

    target: Table
    log: ControlLog
    closes_days: bool

    @classmethod
    def into(
        cls,
        warehouse: Warehouse,
        table_name: str,
        schema: str,
        closes_days: bool,
        sort_by: Sequence[str] = (),
    ) -> "IncrementalCopy":
        target = warehouse.table(table_name, f"{schema}, yyyymm int", "yyyymm", sort_by)
        return cls(target, ControlLog.of(warehouse, table_name), closes_days)

    def open_days(self, start_date: date, end_date: date) -> Watermarks:
        """Return the watermark of each day in the inclusive range that is not marked finished."""
        progress_by_day = self.log.progress(start_date, end_date)
        return {
            day: progress_by_day[day].last_max_id if day in progress_by_day else None
            for day in date_range(start_date, end_date)
            if day not in progress_by_day or not progress_by_day[day].is_finished
        }

    def due_days(self, source_df: DataFrame, watermarks: Watermarks) -> Watermarks:
        """Return the days with new rows, each with a watermark just below its lowest new id.

        An old day's watermark is too low to filter out much of the source. Scanning only ``id``
        and ``created_at`` for new rows gives a tighter bound that lets the copy skip older files.
        If no day has a watermark yet, ``watermarks`` is returned unchanged.
        """
        if all(watermark is None for watermark in watermarks.values()):
            return watermarks
        new_rows_by_day = filter_above_watermarks(
            source_df.select("id", "created_at"), watermarks
        ).groupBy(day_of("created_at"))
        return dict(
            sorted(new_rows_by_day.agg(F.try_subtract(F.min("id"), F.lit(1))).collect())
        )

    def run(
        self,
        source_df: DataFrame,
        watermarks: Watermarks,
        days_per_step: int | None = None,
    ) -> None:
        """Sync the days in ``watermarks``.

        All days are copied in one Spark job, unless ``days_per_step`` is set to checkpoint
        progress in smaller batches.
        """
        pending = list(
            (
                watermarks if self.closes_days else self.due_days(source_df, watermarks)
            ).items()
        )
        batch_size = days_per_step or len(pending) or 1
        for start in range(0, len(pending), batch_size):
            batch = dict(pending[start : start + batch_size])
            self.copy(source_df, batch)
            self.record(batch)

    def copy(self, source_df: DataFrame, watermarks: Watermarks) -> None:
        """Append rows above ``watermarks``, skipping any already written by an interrupted run.

        Only rows up to the last day that run wrote are shuffled for the anti join. Nested columns
        are stored as JSON strings.
        """
        new_df = serialize_nested_columns(
            filter_above_watermarks(source_df, watermarks)
        )
        already_written_df = self._stored_beyond(watermarks)
        (last_written_day,) = already_written_df.agg(
            F.max(day_of("created_at"))
        ).first()
        if last_written_day:
            may_be_duplicate = F.col("created_at") < timestamp_literal(
                last_written_day + DAY
            )
            missing_df = new_df.filter(may_be_duplicate).join(
                already_written_df, "id", "left_anti"
            )
            new_df = new_df.filter(~may_be_duplicate).unionByName(missing_df)
        self.target.append(
            new_df.withColumn("yyyymm", month_number("created_at")), clustered=True
        )

    def record(self, watermarks: Watermarks) -> None:
        """Checkpoint each day's highest id in the target, using 0 when finishing an empty day."""
        max_ids_df = (
            self._stored_beyond(watermarks)
            .groupBy(day_of("created_at"))
            .agg(F.max("id"))
        )
        new_watermarks = dict(max_ids_df.collect())
        checkpoints = [
            SyncProgress(day, watermark, False)
            for day, watermark in new_watermarks.items()
        ]
        if self.closes_days:
            checkpoints += [
                SyncProgress(day, watermark or 0, True)
                for day, watermark in {**watermarks, **new_watermarks}.items()
            ]
        self.log.record(checkpoints)

    def daily_report(self, previous_watermarks: Watermarks) -> DataFrame:
        """Return the total row count, added row count and current watermark per day.

        Only days in ``previous_watermarks`` that have rows in the target are included.
        """
        current_watermarks_df = self.log.states().select(
            F.col("sync_date").alias("day"), "last_max_id"
        )
        return (
            _flag_above_watermarks(self.target.read(), previous_watermarks)
            .groupBy(day_of("created_at").alias("day"), "yyyymm")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("_is_beyond").alias("added_rows"),
            )
            .join(current_watermarks_df, "day", "left")
        )

    def _stored_beyond(self, watermarks: Watermarks) -> DataFrame:
        return filter_above_watermarks(
            self.target.read_partitions({f"{day:%Y%m}" for day in watermarks}),
            watermarks,
        )


def activity_archive(warehouse: Warehouse) -> IncrementalCopy:
    """Return the activity log sync that archives each complete day once."""
    table_name = "activity_logs_archive"
    return IncrementalCopy.into(
        warehouse, table_name, ACTIVITY_SCHEMA, closes_days=True
    )


def activity_timeline(warehouse: Warehouse) -> IncrementalCopy:
    """Return the sync for the time-sorted analytics table, which also loads late-arriving rows."""
    table_name = "activity_logs_timeline"
    sort_columns = ("created_at", "id")
    return IncrementalCopy.into(
        warehouse, table_name, ACTIVITY_SCHEMA, closes_days=False, sort_by=sort_columns
    )


def filter_above_watermarks(df: DataFrame, watermarks: Watermarks) -> DataFrame:
    """Return the rows whose id is above their day's watermark.

    The date range and the lowest watermark are pushed down to the scan.
    """
    is_candidate = F.lit(False)
    if known_watermarks := [
        watermark for watermark in watermarks.values() if watermark is not None
    ]:
        is_candidate |= F.col("id") > min(known_watermarks)
    if unsynced_days := [
        day for day, watermark in watermarks.items() if watermark is None
    ]:
        is_candidate |= in_date_range(
            "created_at", min(unsynced_days), max(unsynced_days)
        )
    candidates_df = df.filter(
        in_date_range("created_at", min(watermarks), max(watermarks)) & is_candidate
    )
    return (
        _flag_above_watermarks(candidates_df, watermarks)
        .filter("_is_beyond")
        .drop("_is_beyond")
    )


def _flag_above_watermarks(df: DataFrame, watermarks: Watermarks) -> DataFrame:
    """Filter to the days in ``watermarks`` and add an ``_is_beyond`` flag.

    The flag is true if the row's id is above its day's watermark or that watermark is null.
    """
    # Small enough to broadcast: one row per calendar day of the run.
    watermarks_df = F.broadcast(
        create_local_dataframe(
            df.sparkSession, watermarks.items(), "_day date, _mark bigint"
        )
    )
    is_above_watermark = F.col("_mark").isNull() | (F.col("id") > F.col("_mark"))
    joined_df = df.join(watermarks_df, day_of("created_at") == F.col("_day"))
    return joined_df.select(*df.columns, is_above_watermark.alias("_is_beyond"))
