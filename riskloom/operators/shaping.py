"""Rank, reshape and combine DataFrames for reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import ColumnOrName, as_column


def top_n(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``n`` rows with ``position`` first. Each task keeps only its local top n."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, group_column: str, n: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``position``.

    Spark also applies the limit before the shuffle, so no task receives all of a large group.
    """
    position = F.row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def explode_dimensions(
    df: DataFrame, dimensions: Mapping[str, ColumnOrName], value_name: str
) -> DataFrame:
    """Explode each row into one row per ``dimension``, with that dimension's value as a string.

    Grouping the result computes several breakdowns with a single scan and shuffle.
    """
    dimension_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            as_column(value).cast("string").alias(value_name),
        )
        for name, value in dimensions.items()
    ]
    return df.select("*", F.inline(F.array(*dimension_structs)))


def per_day(
    df: DataFrame, start: Column, end: Column, date_column: str = "day"
) -> DataFrame:
    """Explode each row by date from ``start`` to ``end`` inclusive, dropping empty ranges."""
    return df.filter(start <= end).withColumn(
        date_column, F.explode(F.sequence(start, end))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine several single-row DataFrames into one row with all of their columns."""
    union_df = union_by_name(single_row_dfs)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])
