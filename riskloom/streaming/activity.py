"""Streaming replication of the activity log, partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.times import day_of
from riskloom.plans.sync.incremental import ACTIVITY_SCHEMA
from riskloom.sources.warehouse import Warehouse

TABLE = "activity_logs_live"


def copy_activity(activity_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer to Spark's file sink, whose metadata log guarantees exactly-once output."""
    writer = activity_df.withColumn("day", day_of("created_at")).writeStream
    return (
        writer.format("parquet")
        .partitionBy("day")
        .option("path", warehouse.path(TABLE))
    )


def copied_activity(warehouse: Warehouse) -> DataFrame:
    reader = warehouse.spark.read.schema(f"{ACTIVITY_SCHEMA}, day date")
    df = reader.parquet(warehouse.path(TABLE))
    return df.select("id", "day", *df.drop("id", "day").columns)
