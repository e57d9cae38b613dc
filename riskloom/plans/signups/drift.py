"""Drift detection between recent signups and the model's training baseline.

Drift is measured with the population stability index (PSI) over the baseline's deciles.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import or_zero
from riskloom.functions.rules import holds
from riskloom.functions.times import timestamp_literal, month_of
from riskloom.operators.skew import SLICE_NUMBER, build_quantile_bucketizer
from riskloom.operators.windows import with_running_totals
from riskloom.plans.signups.features import MODEL_FEATURES, signup_features
from riskloom.plans.signups.requests import validate_requests
from riskloom.plans.signups.scoring import rule_probability
from riskloom.plans.signups.watchlists import Watchlists

NUM_BINS = 10

# Lower bound on a bin's share of rows, which keeps the logarithm finite for empty bins.
MIN_SHARE = 0.0001

_MISSING_BIN = -1


def signal_counts(
    signups: DataFrame, baseline_end: date, today: date, lists: Watchlists
) -> DataFrame:
    """Count rows by ``signal``, ``value`` and complete ``year_month``.

    ``year_month`` is null for the baseline. Missing and non-finite values are reported as null.
    """
    signup_ts = F.col("signup_timestamp")
    period_signups = signups.filter(
        signup_ts < timestamp_literal(max(today.replace(day=1), baseline_end))
    )
    period_signups = period_signups.withColumn(
        "year_month",
        F.when(signup_ts >= timestamp_literal(baseline_end), month_of(signup_ts)),
    )
    accepted, _ = validate_requests(period_signups)
    scored = accepted.withColumn("fraud_probability", rule_probability(lists))

    def unpivot_signals(df: DataFrame, signal_cols: Sequence[str]) -> DataFrame:
        signal_structs = [
            F.struct(
                F.lit(name).alias("signal"), F.col(name).cast("double").alias("value")
            )
            for name in signal_cols
        ]
        return df.select("year_month", F.inline(F.array(*signal_structs)))

    signal_values = unpivot_signals(
        signup_features(period_signups, lists), MODEL_FEATURES
    )
    signal_values = signal_values.union(unpivot_signals(scored, ["fraud_probability"]))
    # Rounding is slow, so it runs after aggregation; a rounded value may appear in several rows.
    rounded_value = F.when(F.abs("value") < math.inf, F.round("value", 6))
    value_counts = signal_values.groupBy("signal", "year_month", "value").agg(
        F.count("*").alias("rows")
    )
    return value_counts.withColumn("value", rounded_value)


def compute_monthly_psi(counts: DataFrame, threshold: float) -> DataFrame:
    """Compute the PSI per signal and post-baseline month, flagging values above ``threshold``."""
    value = F.col("value")
    is_baseline = F.col("year_month").isNull()
    num_edges_below = F.size(
        F.filter(F.coalesce("cuts", F.array()), lambda edge: edge < value)
    )
    bin_number = (
        F.when(value.isNull(), _MISSING_BIN).otherwise(num_edges_below).alias("bin")
    )
    # The bin edges have one row per signal, so they are small enough to broadcast.
    counts_with_edges = counts.join(
        F.broadcast(_compute_baseline_bin_edges(counts.filter(is_baseline))),
        "signal",
        "left",
    )
    histograms = (
        counts_with_edges.groupBy("signal", "year_month", bin_number)
        .agg(F.sum("rows").alias("rows"))
        .groupBy("signal", "year_month")
        .agg(
            F.sum("rows").alias("month_rows"),
            F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias(
                "month_bins"
            ),
        )
    )
    baselines = histograms.filter(is_baseline).drop("year_month")
    baselines = baselines.toDF("signal", "baseline_rows", "baseline_bins")

    def get_bin_share(prefix: str, bin_index: Column) -> Column:
        row_count = or_zero(F.col(f"{prefix}_bins")[bin_index])
        return F.greatest(row_count / F.col(f"{prefix}_rows"), F.lit(MIN_SHARE))

    def add_psi_term(acc: Column, bin_index: Column) -> Column:
        actual = get_bin_share("month", bin_index)
        expected = get_bin_share("baseline", bin_index)
        return acc + (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(
        F.lit(list(range(_MISSING_BIN, NUM_BINS))), F.lit(0.0), add_psi_term
    )
    return (
        histograms.filter(~is_baseline)
        .join(baselines, "signal", "left")
        .withColumn("psi", F.when(F.col("baseline_rows") > 0, psi))
        .select("signal", "year_month", "baseline_rows", "month_rows", "psi")
        .fillna(0, ["baseline_rows"])
        .withColumn("drifted", holds(F.col("psi") > threshold))
    )


def _compute_baseline_bin_edges(baseline: DataFrame) -> DataFrame:
    """Compute each signal's distinct exact deciles without sorting its values in a single task."""
    finite_values = baseline.dropna(subset="value")
    value_counts = finite_values.groupBy("signal", "value").agg(
        F.sum("rows").alias("own")
    )
    bucketed = (
        build_quantile_bucketizer(value_counts, "value")
        .transform(value_counts)
        .withColumn("through", F.col("own"))
    )
    cumulative_counts = with_running_totals(
        bucketed, ["signal"], SLICE_NUMBER, "value", ["through"]
    )

    def count_edges_reached(running_count: Column) -> Column:
        num_full_bins = F.call_function(
            "div", NUM_BINS * running_count, F.col("through_overall")
        )
        return F.least(num_full_bins, F.lit(NUM_BINS - 1))

    is_edge = count_edges_reached(F.col("through")) > count_edges_reached(
        F.col("through") - F.col("own")
    )
    return (
        cumulative_counts.filter(is_edge)
        .groupBy("signal")
        .agg(F.collect_list("value").alias("cuts"))
    )
