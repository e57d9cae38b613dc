"""Skew-resistant window operations that never process all rows of a hot key in one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import or_zero
from riskloom.functions.times import MICROSECOND, epoch_microseconds
from riskloom.operators.joins import salted_join
from riskloom.operators.shaping import union_by_name
from riskloom.operators.skew import (
    SLICE_NUMBER,
    build_quantile_bucketizer,
    find_hot_keys,
    sample_keys,
)
from riskloom.session import cached

# Null timestamps map to a value far before any real one, so they only aggregate with each other.
_NULL_TIME_SENTINEL = -(2**62)


@dataclass(frozen=True)
class Total:
    """A sum of the integer ``value`` over the trailing ``span``, or over all time if it is None."""

    value: Column
    span: timedelta | None = None

    @property
    def lifetime(self) -> int | None:
        """Microseconds from a row's timestamp until it leaves the window."""
        return None if self.span is None else self.span // MICROSECOND + 1


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket_by: str,
    order_by: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Replace ``value_columns`` with their cumulative sums per ``keys``, including ties.

    ``bucket_by`` splits the non-null ``order_by`` column into ascending range buckets that are
    summed in parallel; only a key's bucket totals are combined in one task. Also adds a
    ``<name>_overall`` column for each value with its total over the whole key.
    """
    key_window = Window.partitionBy(*keys).orderBy(bucket_by)
    preceding_buckets = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = df.groupBy(bucket_by, *keys).agg(
        *[
            F.sum(F.sum(name)).over(preceding_buckets).alias(name)
            for name in value_columns
        ],
        *[
            F.sum(F.sum(name)).over(all_buckets).alias(f"{name}_overall")
            for name in value_columns
        ],
    )
    # Offset rows have a null sort key, so they sort first in their bucket.
    running_window = Window.partitionBy(bucket_by, *keys).orderBy(order_by)
    sums = {
        name: F.sum(name).over(running_window)
        for name in offsets.drop(bucket_by, *keys).columns
    }
    return (
        union_by_name([df, offsets])
        .withColumns(sums)
        .filter(F.col(order_by).isNotNull())
    )


def with_trailing_totals(
    df: DataFrame,
    key: str,
    time_column: str,
    totals: Mapping[str, Total],
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add rolling ``totals`` per ``key``, treating null keys as one group.

    Each window looks back from the row's ``time_column`` and includes both bounds and all ties.
    Null values count as 0. Regular keys need one shuffle; hot keys are split into time buckets.

    ``attributes``, with at most one row per key, is left-joined without an additional shuffle of
    ``df``.
    """
    hot_keys = find_hot_keys(sample_keys(df, key))
    timestamped = df.withColumn(
        "_at", F.coalesce(epoch_microseconds(time_column), F.lit(_NULL_TIME_SENTINEL))
    )
    result = _totals_by_window(hot_keys.other_rows(timestamped), key, totals)
    if attributes is not None:
        result = result.join(hot_keys.other_rows(attributes), key, "left")
    if hot_keys:
        hot_result = _totals_by_slices(hot_keys.hot_rows(timestamped), key, totals)
        if attributes is not None:
            # Safe to broadcast: one row per hot key, so at most MAX_HOT_KEYS rows.
            hot_result = hot_result.join(
                F.broadcast(hot_keys.hot_rows(attributes)), key, "left"
            )
        result = result.unionByName(hot_result)
    return result.drop("_at")


def _totals_by_window(
    df: DataFrame, key: str, totals: Mapping[str, Total]
) -> DataFrame:
    """Compute rolling totals in linear time as the difference of two cumulative sums. Spark
    recomputes a sliding frame for every row, which is quadratic for a burst of events.
    """
    window = Window.partitionBy(key).orderBy("_at")

    def cumulative_sum(value: Column, end: int) -> Column:
        return or_zero(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, end))
        )

    def rolling_sum(total: Total) -> Column:
        if total.span is None:
            return cumulative_sum(total.value, Window.unboundedFollowing)
        return cumulative_sum(total.value, Window.currentRow) - cumulative_sum(
            total.value, -total.lifetime
        )

    return df.withColumns({name: rolling_sum(total) for name, total in totals.items()})


def _totals_by_slices(
    df: DataFrame, key: str, totals: Mapping[str, Total]
) -> DataFrame:
    """Compute rolling totals as a cumulative sum of deltas. Rows are pre-aggregated per key and
    timestamp; each sum is added when it enters the window and subtracted when it expires.
    """
    offsets = sorted({0, *[total.lifetime or 0 for total in totals.values()]})

    def build_delta(offset: int) -> Column:
        amounts = [
            (F.col(name) * {0: 1, total.lifetime: -1}.get(offset, 0)).alias(name)
            for name, total in totals.items()
        ]
        effective_at = (F.col("_at") + offset).alias("_at")
        return F.struct(effective_at, F.lit(offset == 0).alias("_is_arrival"), *amounts)

    deltas = (
        df.groupBy("_at", key)
        .agg(
            *[or_zero(F.sum(total.value)).alias(name) for name, total in totals.items()]
        )
        .select(key, F.inline(F.array(*map(build_delta, offsets))))
    )
    delta_times = F.explode(
        F.array(*[F.col("_at") + offset for offset in offsets])
    ).alias("_at")
    with cached(sample_keys(df, "_at")) as sampled_times:
        hot_timestamps = find_hot_keys(sampled_times)
        bucketed = build_quantile_bucketizer(
            sampled_times.select(delta_times), "_at"
        ).transform(deltas)
    running_totals = with_running_totals(
        bucketed, [key], SLICE_NUMBER, "_at", list(totals)
    )
    total_columns = [
        F.col(f"{name}_overall" if total.span is None else name).alias(name)
        for name, total in totals.items()
    ]
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(key).alias("_key")
    totals_by_time = running_totals.filter("_is_arrival").select(
        "_at", join_key, *total_columns
    )
    keyed = df.select("*", join_key)
    return salted_join(
        keyed, totals_by_time, ["_at", "_key"], "inner", hot_timestamps
    ).drop("_key")


def with_previous(
    df: DataFrame, key: str, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row of the same ``key``.

    Each key's rows are ordered by the integer ``order_by`` column. Ties are treated as duplicates
    and only one is kept. ``previous`` is null in a key's first row.
    """
    hot_keys = find_hot_keys(sample_keys(df, key))
    current_values = F.struct(order_by, *columns).alias("previous")
    result = _shift_previous(
        hot_keys.other_rows(df).select("*", current_values), [key], order_by
    )
    if not hot_keys:
        return result

    hot_rows = hot_keys.hot_rows(df)
    bucketizer = build_quantile_bucketizer(sample_keys(hot_rows, order_by), order_by)
    bucketed = bucketizer.transform(hot_rows.distinct()).select("*", current_values)
    # A boundary row carries over the previous bucket's last row. Its null sort key puts it first.
    bucket_window = Window.partitionBy(key).orderBy(SLICE_NUMBER)
    boundary_rows = bucketed.groupBy(SLICE_NUMBER, key).agg(
        F.lag(F.max_by("previous", order_by)).over(bucket_window).alias("previous")
    )
    hot_result = _shift_previous(
        union_by_name([bucketed, boundary_rows]), [SLICE_NUMBER, key], order_by
    )
    return result.unionByName(hot_result.drop(SLICE_NUMBER))


def _shift_previous(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Lag ``previous``; drop duplicates and boundary rows, whose sort key equals the lagged one."""
    lagged = F.lag("previous").over(Window.partitionBy(*keys).orderBy(order_by))
    is_duplicate = F.col(f"previous.{order_by}").eqNullSafe(F.col(order_by))
    return df.withColumn("previous", lagged).filter(~is_duplicate)
