import pytest
from pyspark.sql import functions as F

from riskloom.operators.skew import (
    SLICE_NUMBER,
    HotKeys,
    build_quantile_bucketizer,
    find_hot_keys,
    sample_keys,
)
from riskloom.sources.literals import create_local_dataframe
from tests.support import collect_sorted_tuples


def test_detects_hot_keys_including_null(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(
        F.col("id") % 3 == 1, F.col("id") % 1_000
    )
    hot_keys = find_hot_keys(
        sample_keys(spark.range(600_000).withColumn("key", key), "key")
    )
    assert hot_keys.pieces.keys() == {-1, None}


@pytest.mark.parametrize(("rows", "keys"), [(2_000_000, 20), (5_000, 1), (0, 1)])
def test_keys_within_task_share_or_below_row_threshold_are_not_hot(spark, rows, keys):
    assert not find_hot_keys(
        sample_keys(spark.range(rows).withColumn("id", F.col("id") % keys), "id")
    )


def test_hot_key_split_neither_drops_nor_duplicates_rows(spark):
    df = create_local_dataframe(spark, [(None,), (1,), (2,)], "key int")
    for hot_values in [(), (1,), (None,), (None, 2)]:
        hot_keys = HotKeys("key", dict.fromkeys(hot_values, 2))
        assert collect_sorted_tuples(hot_keys.hot_rows(df)) == list(zip(hot_values))
        assert collect_sorted_tuples(
            hot_keys.hot_rows(df).union(hot_keys.other_rows(df))
        ) == collect_sorted_tuples(df)


def test_quantile_buckets_are_balanced_for_skewed_values(spark):
    value = F.when(F.col("id") < 30_000, F.col("id")).otherwise(F.col("id") * 10**9)
    df = spark.range(32_000).select(value.alias("value"))
    bucket_sizes_df = (
        build_quantile_bucketizer(df, "value")
        .transform(df)
        .groupBy(SLICE_NUMBER)
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 2_000
