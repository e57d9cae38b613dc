from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.literals import create_local_dataframe


def evaluate(
    spark: SparkSession,
    function: Callable[..., Column],
    inputs: list,
    *input_types: str,
) -> list:
    """Evaluate a column function on each input. Use tuples for functions of multiple columns."""
    schema = ", ".join(
        f"input_{i} {data_type}" for i, data_type in enumerate(input_types)
    )
    df = create_local_dataframe(
        spark, inputs if len(input_types) > 1 else zip(inputs), schema
    )
    return df.select(function(*map(F.col, df.columns))).toArrow()[0].to_pylist()
