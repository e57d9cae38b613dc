"""Feature ranking by correlation with the fraud label and by model importance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import ratio
from riskloom.sources.literals import create_local_dataframe

TOP_FEATURE_COUNT = 15


def is_top_feature(rank: Column) -> Column:
    return (rank <= TOP_FEATURE_COUNT).alias(f"in_top_{TOP_FEATURE_COUNT}")


def compute_label_correlations(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's Pearson correlation with a boolean label in a single pass.

    Rows with a missing feature or label are excluded pairwise. The correlation is null if either
    column is constant over the remaining rows, or if any value is infinite.
    """
    feature_values = F.array(*[F.col(name).cast("double") for name in feature_cols])
    x, y = F.col("x"), F.col("y")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.nanvl(
        ratio(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))), F.lit(None)
    )
    correlations = (
        df.withColumn("y", F.col(label_col).cast("double"))
        .select(y, F.posexplode(feature_values).alias("index", "x"))
        .filter(y.isNotNull() & x.isNotNull() & ~F.isnan(x))
        .groupBy("index")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(has_variance, pearson).alias("correlation"),
        )
    )
    feature_lookup = create_local_dataframe(
        df.sparkSession, enumerate(feature_cols), "index int, feature string"
    )
    # Round so that floating-point error does not break ties between equal correlations.
    abs_correlation = F.round(F.abs("correlation"), 12)
    rank = F.row_number().over(
        Window.orderBy(abs_correlation.desc_nulls_last(), "feature")
    )
    return (
        feature_lookup.join(correlations, "index", "left")
        .fillna(0, ["pair_count"])
        .select(
            "feature",
            "pair_count",
            "correlation",
            is_top_feature(
                F.when(abs_correlation.isNotNull(), rank).otherwise(
                    TOP_FEATURE_COUNT + 1
                )
            ),
        )
    )
