"""Skew-aware joins that salt hot keys.

Spark's built-in skew handling uses compressed sizes, so it misses large numbers of identical rows,
and it cannot split the right side of a left join. These joins spread a hot key's rows across salt
buckets and replicate the matching rows on the other side to each bucket. A lookup table small
enough to broadcast needs no salting.

Detecting hot keys takes an extra scan of the join key. If that would recompute an expensive plan,
pass a cheaper DataFrame with the same keys as ``sized_by``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import holds
from riskloom.operators.skew import HotKeys, find_hot_keys, find_hot_pairs, sample_keys
from riskloom.session import is_within_broadcast_threshold, get_shuffle_partitions


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup table with one row per key."""
    if is_within_broadcast_threshold(lookup):
        return rows.join(lookup, key, how)
    return salted_join(
        rows, lookup, [key], how, find_hot_keys(sample_keys(sized_by or rows, key))
    )


def salted_join(
    rows: DataFrame, other_df: DataFrame, keys: list[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the ``hot_keys`` of ``rows``."""
    if not hot_keys:
        return rows.join(other_df, keys, how)
    salted_df = rows.withColumn("_piece", hot_keys.own_piece(rows))
    replicated_df = other_df.withColumn("_piece", hot_keys.every_piece())
    return salted_df.join(replicated_df, [*keys, "_piece"], how).drop("_piece")


def skew_aware_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    sized_by: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Left join on ``key``, handling skew in either input or in the join output."""
    hot_left, hot_right = find_hot_pairs(*(sized_by or (left_df, right_df)), key)
    if not hot_left or (not hot_right and is_within_broadcast_threshold(right_df)):
        return left_df.join(right_df, key, "left")
    if not hot_right:
        return salted_join(left_df, right_df, [key], "left", hot_left)
    join_keys = [key, "_piece", "_share"]
    left_df = left_df.withColumn("_piece", hot_left.own_piece(left_df))
    right_df = right_df.withColumns(
        {"_share": hot_right.own_piece(right_df), "_is_match": F.lit(True)}
    )
    # Small partitions can have a large fan-out, so an explicit count stops AQE coalescing them.
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    left_df = left_df.withColumn("_share", hot_right.every_piece()).repartition(
        num_partitions, *join_keys
    )
    joined_df = left_df.join(
        right_df.withColumn("_piece", hot_left.every_piece()), join_keys, "left"
    )
    joined_df = joined_df.drop("_piece")
    # A key that is hot on the right has matches, so drop unmatched rows from its empty buckets.
    return joined_df.filter(F.col("_is_match") | ~holds(hot_right.is_hot())).drop(
        "_share", "_is_match"
    )


def counted_left_join(rows: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Left join for aggregation, collapsing identical matches into one row with a ``pairs`` count.

    This avoids a join explosion when both sides contain many duplicate rows.
    """
    matched_df = lookup_join(large_df, rows.select(key).distinct(), key, "left_semi")
    counts_df = matched_df.groupBy(*large_df.columns).agg(F.count("*").alias("pairs"))
    return skew_aware_left_join(rows, counts_df, key, sized_by=(rows, large_df)).fillna(
        1, ["pairs"]
    )
