"""Load plain Parquet tables into the warehouse layout used by the update jobs, with checksum validation."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskloom.functions.numbers import or_zero
from riskloom.operators.shaping import explode_dimensions, union_by_name
from riskloom.plans.quality.checks import row_hashes, normalize_type_name
from riskloom.session import run_concurrently
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.schemas import LANDING_SCHEMAS
from riskloom.sources.warehouse import Warehouse


class CopyMismatchError(RuntimeError):
    """Raised when the written rows do not match the source."""


@dataclass(frozen=True)
class SourceTable:
    """A table to load. ``location`` and ``schema`` are optional for landing tables."""

    name: str
    location: str = ""
    schema: str = ""

    def __post_init__(self) -> None:
        if not (self.schema or self.name in LANDING_SCHEMAS):
            raise ValueError(f"{self.name} is no landing table, so it needs a schema.")


@dataclass(frozen=True)
class LoadPolicy:
    tables: tuple[SourceTable, ...] = tuple(map(SourceTable, LANDING_SCHEMAS))


DEFAULT_POLICY = LoadPolicy()


def load_missing_tables(
    warehouse: Warehouse, data_dir: str, policy: LoadPolicy
) -> dict[str, DataFrame]:
    """Copy missing tables into the warehouse and return every configured table as stored.

    Each copy is published atomically after verification. Existing tables are skipped, so a
    rerun neither duplicates rows nor restores erased values.
    """

    def load_table(source: SourceTable) -> DataFrame:
        schema = source.schema or LANDING_SCHEMAS[source.name]
        if not warehouse.has_table(source.name):
            location = source.location or f"{data_dir}/{source.name}.parquet"
            source_df = warehouse.spark.read.schema(schema).parquet(location)
            source_checksum = Observation()
            observed_df = source_df.observe(source_checksum, *_checksum(source_df))
            verify = partial(_verify, source.name, source_checksum)
            warehouse.table(source.name, schema).replace(observed_df, verify)
        return warehouse.existing_table(source.name, schema).read()

    stored_dfs = run_concurrently(
        warehouse.spark, [partial(load_table, source) for source in policy.tables]
    )
    return {source.name: df for source, df in zip(policy.tables, stored_dfs)}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count, null count and exact distinct count of every column."""

    def unpivot(name: str, rows: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0.
        values = {
            column: (
                F.col(column) + 0.0 if dtype in ("float", "double") else F.col(column)
            )
            for column, dtype in rows.dtypes
        }
        exploded_df = explode_dimensions(rows, values, "_value").drop(*rows.columns)
        return exploded_df.select(F.lit(name), "*").toDF(
            "table_name", "column_name", "value"
        )

    unpivoted_df = union_by_name(unpivot(name, df) for name, df in tables.items())
    columns = [(name, field) for name, df in tables.items() for field in df.schema]
    column_types_df = create_local_dataframe(
        unpivoted_df.sparkSession,
        [
            (name, field.name, normalize_type_name(field.dataType))
            for name, field in columns
        ],
        "table_name string, column_name string, data_type string",
    )
    return (
        union_by_name(
            [unpivoted_df.groupBy(*unpivoted_df.columns).count(), column_types_df]
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.max("data_type").alias("data_type"),
            or_zero(F.sum("count")).alias("row_count"),
            or_zero(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_values"),
        )
    )


def _verify(name: str, source: Observation, copy: DataFrame) -> None:
    """Validate the written files against the ``source`` checksum observed during the copy."""
    if copy.agg(*_checksum(copy)).first().asDict() != source.get:
        raise CopyMismatchError(
            f"The copy of {name} differs from its source and was not published."
        )


def _checksum(rows: DataFrame) -> list[Column]:
    """Build an order-independent checksum from the row count and the sums of the row hashes."""
    hash_sums = [
        F.sum(row_hash.cast("decimal(20,0)")) for row_hash in row_hashes(rows.columns)
    ]
    return [
        total.alias(f"total_{i}") for i, total in enumerate([F.count("*"), *hash_sums])
    ]
