from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.joins import (
    counted_left_join,
    lookup_join,
    skew_aware_left_join,
)
from riskloom.session import SHUFFLE_PARTITIONS_KEY, session_settings
from riskloom.sources.literals import create_local_dataframe
from tests.support import largest_task_share, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def sides(spark, large_cluster, small_hot_keys):
    """Return join inputs with hot keys: null and 1 in both, 2 and 4 on the left, 3 and 5 on the right."""
    rng = Random(0)
    left_keys = [None, 1, 2, 4] * 25 + [3, 6, 7, 7]
    right_keys = [None, 1, 3, 5] * 25 + [2, 7, 7, 8]
    return [
        create_local_dataframe(
            spark,
            [(key, rng.choice([None, "x"])) for key in keys],
            f"key int, {value_col} string",
        ).repartition(3)
        for value_col, keys in (("l", left_keys), ("r", right_keys))
    ]


@pytest.fixture
def copies(spark, large_cluster):
    """Return a skewed DataFrame in which a third of the rows are identical."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=64).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(sides, how):
    left_df = sides[0]
    lookup_df = sides[1].groupBy("key").count()
    assert collect_sorted_tuples(
        lookup_join(left_df, lookup_df, "key", how)
    ) == collect_sorted_tuples(left_df.join(lookup_df, "key", how))


def test_skew_aware_left_join_matches_builtin_left_join(sides):
    left_df, right_df = sides
    assert collect_sorted_tuples(
        skew_aware_left_join(left_df, right_df, "key")
    ) == collect_sorted_tuples(left_df.join(right_df, "key", "left"))


def test_counted_left_join_matches_builtin_left_join_when_expanded(sides):
    left_df, right_df = sides
    counted_rows = collect_sorted_tuples(counted_left_join(left_df, right_df, "key"))
    expanded_rows = [row[:-1] for row in counted_rows for _ in range(row[-1])]
    assert expanded_rows == collect_sorted_tuples(left_df.join(right_df, "key", "left"))


def test_counted_left_join_counts_duplicates_without_fan_out(spark):
    duplicates_df = spark.range(1_000_000).select(F.lit(1).alias("key"))
    assert (
        counted_left_join(duplicates_df, duplicates_df, "key")
        .agg(F.sum("pairs"))
        .first()[0]
        == 10**12
    )


def test_duplicate_rows_on_either_side_are_distributed_across_tasks(spark, copies):
    unique_df = spark.range(60_000).toDF("key")
    assert largest_task_share(copies.join(unique_df, "key")) > 0.33
    assert largest_task_share(lookup_join(copies, unique_df, "key")) < 0.1
    assert largest_task_share(skew_aware_left_join(copies, unique_df, "key")) < 0.1
    assert largest_task_share(skew_aware_left_join(unique_df, copies, "key")) < 0.1


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = get_physical_plan(lookup_join(spark.range(10**12), spark.range(10), "id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def measure_output_skew(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes), sum(partition_sizes)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_key_with_few_rows_but_high_fan_out_is_distributed_across_tasks(
    spark, broadcast_limit
):
    base_df = spark.range(200_000).withColumn(
        "key", F.when(F.col("id") >= 4_000, F.col("id"))
    )
    left_df, right_df = (base_df.fillna(0).toDF(id_col, "key") for id_col in "lr")
    settings = {
        SHUFFLE_PARTITIONS_KEY: "32",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with session_settings(spark, settings):
        max_partition_share, total_rows = measure_output_skew(
            skew_aware_left_join(left_df, right_df, "key")
        )
    assert max_partition_share < 0.1 and total_rows == 4_000**2 + 196_000


@pytest.mark.usefixtures("large_cluster")
def test_hot_key_in_single_input_partition_is_distributed_across_tasks(spark):
    key = F.greatest("id", F.lit(19_999))
    sorted_df = spark.range(60_000, numPartitions=3).withColumn("key", key)
    max_partition_share, _ = measure_output_skew(
        lookup_join(sorted_df, spark.range(60_000).toDF("key"), "key")
    )
    assert max_partition_share < 0.1
