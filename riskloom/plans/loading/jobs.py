"""Entry point for loading the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.loading.copies import (
    DEFAULT_POLICY,
    LoadPolicy,
    profile_columns,
    load_missing_tables,
)
from riskloom.sources.warehouse import Warehouse


def warehouse_tables_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    policy: LoadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Copy and verify the tables missing from the warehouse, then profile every stored column."""
    return profile_columns(
        load_missing_tables(Warehouse.open(spark, warehouse_dir), data_dir, policy)
    )
