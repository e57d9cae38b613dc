"""Conversion rates by user group. All functions expect the output of ``with_furthest_stage``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import (
    exact_ratio,
    or_zero,
    percent,
    percent_half_even,
    ratio,
    two_sided_normal_tail,
)
from riskloom.functions.times import month_label
from riskloom.operators.shaping import explode_dimensions
from riskloom.plans.funnel.stages import Stage, count_users_reaching

SEGMENTS = {
    "source": "signup_source",
    "device": "signup_device_type",
    "country": "signup_country",
}

SIGNIFICANCE_LEVEL = 0.05
# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96

_RATE_NAMES = {
    Stage.OPENED: "open_rate",
    Stage.CLICKED: "click_rate",
    Stage.TRIAL: "trial_rate",
    Stage.PAID: "conversion_rate",
}
_ENGAGEMENT_STAGES = {"opened": Stage.OPENED, "clicked": Stage.CLICKED}
_CAMPAIGN_STAGES = _ENGAGEMENT_STAGES | {"converted": Stage.PAID}
_COHORT_STAGES = _ENGAGEMENT_STAGES | {"trial": Stage.TRIAL, "paid": Stage.PAID}


def compute_conversion_rates(
    users: DataFrame, group_keys: list[str], stages: Mapping[str, Stage]
) -> DataFrame:
    """Return the count and percentage of users reaching each stage per group, skipping null keys."""
    counts = [count_users_reaching(stage).alias(name) for name, stage in stages.items()]
    rates = {
        _RATE_NAMES[stage]: percent_half_even(name, "total_users")
        for name, stage in stages.items()
    }
    grouped = users.dropna(subset=group_keys).groupBy(*group_keys)
    return grouped.agg(F.count("*").alias("total_users"), *counts).withColumns(rates)


def compute_cohort_conversion(users: DataFrame) -> DataFrame:
    users_with_month = users.withColumn("signup_month", month_label("created_at"))
    return compute_conversion_rates(users_with_month, ["signup_month"], _COHORT_STAGES)


def compute_variant_conversion(users: DataFrame) -> DataFrame:
    return compute_conversion_rates(users, ["ab_variant"], _CAMPAIGN_STAGES)


def segments(users: DataFrame) -> DataFrame:
    """Compute conversion rates by source, device and country, ranked within each dimension."""
    rank_window = Window.partitionBy("dimension").orderBy(
        exact_ratio("converted", "total_users").desc(), "segment"
    )
    user_segments = explode_dimensions(users, SEGMENTS, "segment")
    rates = compute_conversion_rates(
        user_segments, ["dimension", "segment"], _CAMPAIGN_STAGES
    )
    return rates.withColumn("position", F.row_number().over(rank_window))


def compute_click_significance(users: DataFrame, control: str = "control") -> DataFrame:
    """Run a two-proportion z-test of each variant's click rate against ``control``.

    The test uses the pooled standard error. The confidence interval uses the unpooled standard
    error and is reported in percentage points.
    """
    is_control = F.col("ab_variant") == control
    click_stats = F.struct(
        F.col("clicked").alias("hits"), F.col("total_users").alias("size")
    )
    comparisons = compute_variant_conversion(users).select(
        "ab_variant",
        click_stats.alias("variant"),
        F.max(F.when(is_control, click_stats))
        .over(Window.partitionBy())
        .alias("control"),
    )
    baseline = F.col("control")
    variant = F.col("variant")
    baseline_rate = baseline["hits"] / baseline["size"]
    variant_rate = variant["hits"] / variant["size"]
    pooled_rate = (baseline["hits"] + variant["hits"]) / (
        baseline["size"] + variant["size"]
    )

    def standard_error(p1: Column, p2: Column) -> Column:
        return F.sqrt(
            p1 * (1 - p1) / baseline["size"] + p2 * (1 - p2) / variant["size"]
        )

    rate_diff = variant_rate - baseline_rate
    margin_of_error = _Z_95 * standard_error(baseline_rate, variant_rate)
    return (
        comparisons.filter(baseline.isNotNull() & ~is_control)
        .withColumn(
            "z_score",
            or_zero(ratio(rate_diff, standard_error(pooled_rate, pooled_rate))),
        )
        .withColumn("tail", two_sided_normal_tail("z_score"))
        .select(
            "ab_variant",
            baseline_rate.alias("control_rate"),
            variant_rate.alias("variant_rate"),
            or_zero(percent(rate_diff, baseline_rate)).alias("lift"),
            "z_score",
            F.bround("tail", 4).alias("p_value"),
            (F.col("tail") < SIGNIFICANCE_LEVEL).alias("significant"),
            (100 * (rate_diff - margin_of_error)).alias("ci_lower"),
            (100 * (rate_diff + margin_of_error)).alias("ci_upper"),
        )
    )
