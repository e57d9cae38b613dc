"""Lineage events stored as JSON Lines, based on the OpenLineage run event schema."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.clock import utc_now
from riskloom.sources.files import append_json_lines, read_json_lines
from riskloom.sources.folders import path_exists
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.warehouse import Warehouse

NAMESPACE = "warehouse"
EVENT_TYPE = "COMPLETE"

EVENT_SCHEMA = """
    eventType string,
    eventTime timestamp_ntz,
    run struct<runId: string>,
    job struct<namespace: string, name: string>,
    inputs array<struct<namespace: string, name: string>>,
    outputs array<struct<
        namespace: string, name: string, columnLineage: map<string, array<string>>
    >>,
    metadata struct<status: string, duration_seconds: double>
"""


@dataclass(frozen=True)
class EventLog:
    """An append-only log of lineage events, stored in a warehouse directory."""

    warehouse: Warehouse
    name: str

    def read(self) -> DataFrame:
        spark = self.warehouse.spark
        if not path_exists(spark, self._path):
            return create_local_dataframe(spark, [], EVENT_SCHEMA)
        return read_json_lines(spark, self._path, EVENT_SCHEMA)

    def runs(self) -> DataFrame:
        """Return the events flattened into run records."""
        return self.read().select(
            F.col("run.runId").alias("run_id"),
            F.col("job.name").alias("job_name"),
            "metadata.status",
            F.col("inputs.name").alias("input_tables"),
            F.col("outputs.name").alias("output_tables"),
            F.col("eventTime").alias("event_time"),
            "metadata.duration_seconds",
        )

    def add_runs(self, runs: DataFrame) -> None:
        """Append an event for each flattened run record whose ``run_id`` is not already logged."""
        normalized_runs = runs.withColumn("run_id", F.col("run_id").cast("string"))
        new_events = normalized_runs.join(self.runs(), "run_id", "left_anti").select(
            F.lit(EVENT_TYPE).alias("eventType"),
            F.col("event_time").alias("eventTime"),
            F.struct(F.col("run_id").alias("runId")).alias("run"),
            _namespaced_struct(F.col("job_name")).alias("job"),
            F.transform("input_tables", _namespaced_struct).alias("inputs"),
            F.transform("output_tables", _namespaced_struct).alias("outputs"),
            F.struct("status", "duration_seconds").alias("metadata"),
        )
        append_json_lines(new_events, self._path)

    @contextmanager
    def step(
        self,
        job_name: str,
        input_tables: Sequence[str],
        output_table: str,
        column_lineage: Mapping[str, Sequence[str]] | None = None,
    ) -> Iterator[None]:
        """Append a lineage event when the ``with`` block exits, even if it raises.

        ``column_lineage`` maps output columns to their sources, given as ``table.column``.
        """
        started_at, status = utc_now(), "failed"
        try:
            yield
            status = "success"
        finally:
            ended_at = utc_now()
            event = (
                EVENT_TYPE,
                ended_at,
                (str(uuid.uuid4()),),
                (NAMESPACE, job_name),
                [(NAMESPACE, name) for name in input_tables],
                [(NAMESPACE, output_table, column_lineage)],
                (status, (ended_at - started_at).total_seconds()),
            )
            events = create_local_dataframe(self.warehouse.spark, [event], EVENT_SCHEMA)
            append_json_lines(events, self._path)

    @property
    def _path(self) -> str:
        return self.warehouse.path(f"lineage_events/{self.name}")


def _namespaced_struct(name: Column) -> Column:
    return F.struct(F.lit(NAMESPACE).alias("namespace"), name.alias("name"))
