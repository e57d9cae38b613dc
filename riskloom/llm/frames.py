"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.sources.folders import materialize

BROADCAST_ROWS_SETTING = "spark.riskloom.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def unique_column_name(existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with ``existing_names``."""
    lowercase_names = {name.lower() for name in existing_names}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in lowercase_names
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting existing columns with the same names."""
    temp_column = unique_column_name(rows.columns)
    with_struct = rows.withColumn(temp_column, struct)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash, to support null and duplicate ids."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def attach(
    rows: DataFrame,
    stored: DataFrame,
    key: str,
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow, materialized table that is not skewed on ``key``.

    The table is broadcast if its row count (``size``, if provided) is within
    ``BROADCAST_ROWS_SETTING``. Otherwise both sides are shuffled and hot keys are split.
    """
    broadcast_threshold = int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if (stored.count() if size is None else size) <= broadcast_threshold:
        return rows.join(F.broadcast(stored), key, how)
    return lookup_join(rows, stored, key, how)


def join_lookup(
    rows: DataFrame, key: Column, stored: DataFrame, size: int | None = None
) -> tuple[DataFrame, str]:
    """Left join ``rows`` to a materialized key-value table on the ``key`` expression.

    Return the joined DataFrame and the name of the value column. ``rows`` may use any column names.
    """
    value_column = unique_column_name(rows.columns)
    keyed = rows.select(key.alias("key"), F.struct("*").alias("row"))
    joined = attach(keyed, stored.toDF("key", value_column), "key", size=size)
    return joined.select("row.*", value_column), value_column


def deduplicate_by_id(rows: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Deduplicate rows by non-null id, keeping the row with the smallest ``order_column``.

    For rows without duplicates, only the ids are shuffled.
    """
    ids = rows.select(F.col(id_column).alias("id")).dropna()
    duplicate_ids = ids.groupBy("id").count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return rows
    with_counts, count_column = join_lookup(
        rows, F.col(id_column), materialize(duplicate_ids)
    )
    unique_rows = with_counts.filter(F.isnull(count_column)).drop(count_column)
    duplicate_rows = with_counts.filter(F.isnotnull(count_column)).drop(count_column)
    min_row = F.min_by(F.struct("*"), F.struct(order_column)).alias("row")
    return unique_rows.union(
        duplicate_rows.groupBy(id_column).agg(min_row).select("row.*")
    )
