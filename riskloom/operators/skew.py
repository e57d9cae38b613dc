"""Detect hot keys that are too large for one task, and distribute their rows across tasks.

Both steps use estimates from a small sample. The estimates only affect partitioning: every row is
processed, and the results do not depend on the sample.
"""

import math
import re
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.rules import holds, translate
from riskloom.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.riskloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# A key outside the top 10,000 has under 1/10,000 of the rows, which is no more than one core's
# share even on a very large cluster. The same reasoning applies to quantile buckets.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 10_000

SLICE_NUMBER = "_slice_number"

# Expected number of sampled rows for a key exactly at the hot key threshold.
_HOT_KEY_SAMPLE_COUNT = 100

# A key sampled fewer times than this across both join sides has negligible fan-out.
_PAIR_SAMPLE_COUNT = 3

_UNHASHABLE = re.compile(r"\b(map|variant)\b")


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column`` to salt, each with its number of salt buckets."""

    column: str
    pieces: dict[object, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        key = F.col(self.column)
        is_listed = key.isin([value for value in self.pieces if value is not None])
        return is_listed | key.isNull() if None in self.pieces else is_listed

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_hot())

    def other_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(~holds(self.is_hot())) if self else df

    def own_piece(self, df: DataFrame) -> Column:
        """Return the salt for each row of ``df``, which is 0 unless its key is hot.

        The salt is a hash of the row and its partition id. This spreads out both distinct rows in
        one partition and identical rows in different partitions and, unlike a random salt, is
        deterministic across task retries.
        """
        hashable_columns = [
            f"`{name}`" for name, dtype in df.dtypes if not _UNHASHABLE.search(dtype)
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
        return (
            F.when(self.is_hot(), F.pmod(row_hash, self._piece_count()))
            .otherwise(0)
            .cast("int")
        )

    def every_piece(self) -> Column:
        """Return a generator column that replicates a row to each salt bucket of its key."""
        return F.explode(F.sequence(F.lit(0), self._piece_count() - 1))

    def _piece_count(self) -> Column:
        num_buckets = F.when(F.col(self.column).isNull(), self.pieces.get(None, 1))
        if buckets_by_key := {
            value: n for value, n in self.pieces.items() if value is not None
        }:
            num_buckets = num_buckets.when(
                self.is_hot(), translate(self.column, buckets_by_key)
            )
        return num_buckets.otherwise(1)


def sample_keys(df: DataFrame, column: str) -> DataFrame:
    """Sample ``column`` at a rate just high enough to detect hot keys."""
    return df.select(column).sample(_get_sample_fraction(df.sparkSession), seed=0)


def find_hot_keys(sample_df: DataFrame) -> HotKeys:
    """Find sampled keys, including null, above both the hot key threshold and mean partition size.

    Each hot key is split into salt buckets of about half the mean partition size.
    """
    spark, (column,) = sample_df.sparkSession, sample_df.columns
    sample_size, key_counts = _count_frequent_values(
        sample_df, min(_get_hot_key_threshold(spark), _HOT_KEY_SAMPLE_COUNT)
    )
    partition_size = sample_size / get_shuffle_partitions(spark)
    buckets_by_key = {
        value: math.ceil(2 * count / partition_size)
        for value, count in key_counts.items()
        if count > partition_size
    }
    return HotKeys(column, buckets_by_key)


def find_hot_pairs(
    left_df: DataFrame, right_df: DataFrame, column: str
) -> tuple[HotKeys, HotKeys]:
    """Find keys whose left join input or output exceeds the hot threshold and mean partition size.

    Candidate keys are found by sampling, then counted exactly. Each hot key is salted on both sides,
    with more buckets on the larger side, so each bucket pair is about an eighth of a partition.
    """
    spark = left_df.sparkSession
    keys_df = left_df.select(column, F.lit(True).alias("is_left")).union(
        right_df.select(column, F.lit(False)).dropna()
    )
    sample_df = keys_df.sample(_get_sample_fraction(spark), seed=0).select(column)
    sample_size, candidates = _count_frequent_values(sample_df, _PAIR_SAMPLE_COUNT - 1)
    if not candidates:
        return HotKeys(column, {}), HotKeys(column, {})
    grouped = HotKeys(column, candidates).hot_rows(keys_df).groupBy(column)
    key_counts = grouped.agg(
        F.count_if("is_left"), F.count_if(~F.col("is_left"))
    ).collect()
    join_sizes = {
        value: max(left_count, 1) * max(right_count, 1)
        for value, left_count, right_count in key_counts
    }
    other_row_count = (sample_size - sum(candidates.values())) / _get_sample_fraction(
        spark
    )
    partition_size = (
        other_row_count + sum(join_sizes.values())
    ) / get_shuffle_partitions(spark)

    left_buckets, right_buckets = {}, {}
    for value, left_count, right_count in key_counts:
        if join_sizes[value] > max(partition_size, _get_hot_key_threshold(spark)):
            num_bucket_pairs = math.ceil(8 * join_sizes[value] / partition_size)
            num_right_buckets = min(
                max(
                    round(
                        math.sqrt(num_bucket_pairs * right_count / max(left_count, 1))
                    ),
                    1,
                ),
                num_bucket_pairs,
            )
            left_buckets[value] = math.ceil(num_bucket_pairs / num_right_buckets)
            if num_right_buckets > 1:
                right_buckets[value] = num_right_buckets
    return HotKeys(column, left_buckets), HotKeys(column, right_buckets)


def build_quantile_bucketizer(df: DataFrame, column: str) -> Bucketizer:
    """Build a Bucketizer that adds a ``SLICE_NUMBER`` column, non-decreasing in ``column``.

    The splits are quantiles of ``df``, so buckets stay balanced when the distribution is skewed.
    """
    num_buckets = min(4 * get_shuffle_partitions(df.sparkSession), MAX_SLICES)
    quantiles = df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    splits = sorted({float("-inf"), 0.0, float("inf"), *quantiles})
    return Bucketizer(splits=splits, inputCol=column, outputCol=SLICE_NUMBER)


def _count_frequent_values(
    sample_df: DataFrame, threshold: int
) -> tuple[int, dict[object, int]]:
    """Return the sample size and the counts of its most frequent values."""
    (column,) = sample_df.columns
    counts_df = sample_df.rollup(column).agg(
        F.count("*").alias("seen"), F.grouping_id().alias("is_total")
    )
    frequent_df = counts_df.filter(F.col("seen") > threshold)
    top_rows = frequent_df.orderBy(F.desc("is_total"), F.desc("seen")).take(
        1 + MAX_HOT_KEYS
    )
    return (top_rows[0].seen if top_rows else 0), {
        value: count for value, count, _ in top_rows[1:]
    }


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(_HOT_KEY_SAMPLE_COUNT / _get_hot_key_threshold(spark), 1.0)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
