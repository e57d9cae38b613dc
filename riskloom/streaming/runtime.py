"""Shared source, trigger and checkpoint configuration for the streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.session import SHUFFLE_PARTITIONS_KEY, session_settings
from riskloom.sources.files import CSV_READ_OPTIONS, JSON_READ_OPTIONS
from riskloom.sources.warehouse import Table, Warehouse

BATCH_ID = "batch_id"

_READ_OPTIONS = {"csv": CSV_READ_OPTIONS, "json": JSON_READ_OPTIONS}


@dataclass(frozen=True)
class StreamSettings:
    """File source and trigger settings.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is unset, the stream processes
    all available data and stops.
    """

    file_format: str = "parquet"
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
        reader = spark.readStream.format(self.file_format).schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.options(**_READ_OPTIONS.get(self.file_format, {})).load(
            str(input_dir)
        )

    def start(
        self,
        writer: DataStreamWriter,
        warehouse: Warehouse,
        name: str,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the stream ``name``, resuming from its checkpoint in this warehouse.

        Each micro-batch commits every state store partition, so streams with little state should
        set ``state_partitions`` below the session's shuffle partition count. The number of state
        partitions is fixed on the first run.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_dir = warehouse.path(f"stream_progress/{name}")
        shuffle_conf = (
            {SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
        )
        with session_settings(warehouse.spark, shuffle_conf):
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )


DEFAULT_SETTINGS = StreamSettings()


def batch_partitioned_table(warehouse: Warehouse, name: str, schema: str) -> Table:
    """Return a table partitioned by batch ID, for use with ``overwrite_batch_partition``."""
    return warehouse.table(name, f"{schema}, {BATCH_ID} bigint", partition_by=BATCH_ID)


def overwrite_batch_partition(table: Table, df: DataFrame, batch_id: int) -> DataFrame:
    """Write a batch to its partition, overwriting any earlier attempt, and read it back."""
    table.replace_partitions(df.withColumn(BATCH_ID, F.lit(batch_id)), clustered=True)
    return table.read_partitions([batch_id])
