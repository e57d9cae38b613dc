"""Helpers for building small test inputs and inspecting results."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.files import write_csv
from riskloom.sources.folders import generate_unique_path
from riskloom.sources.landing import read_table
from riskloom.sources.schemas import LANDING_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_landing_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a landing table. Omitted columns are null; timestamps and decimals may be strings."""
    column_types = dict(
        field.split() for field in re.split(r",\s", LANDING_SCHEMAS[name])
    )
    assert all(row.keys() <= column_types.keys() for row in rows)
    return pa.table(
        {
            column: pa.array([row.get(column) for row in rows]).cast(
                _ARROW_TYPES[data_type]
            )
            for column, data_type in column_types.items()
        }
    )


def write_landing_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every landing table to ``data_dir``; unspecified tables are written empty."""
    for name in LANDING_SCHEMAS:
        pq.write_table(
            make_landing_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def export_csv(spark: SparkSession, data_dir: str, table: str) -> str:
    path = generate_unique_path(spark, table)
    write_csv(read_table(spark, data_dir, table), path)
    return path


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as row tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including AQE changes once ``df`` has been collected."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that causes a task failure when evaluated."""
    return df.filter(
        F.assert_true(F.spark_partition_id() < 0, "stopped for the test").isNull()
    )
