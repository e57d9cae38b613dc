"""Publish the funnel analysis tables and a single-row summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import exact_ratio
from riskloom.operators.shaping import combine_single_rows
from riskloom.plans.funnel import conversion, revenue
from riskloom.plans.funnel.stages import compute_funnel_steps, with_furthest_stage
from riskloom.sources.warehouse import Warehouse

# User columns needed for the analysis. PII (names, addresses) is excluded from the report tables.
_USER_COLUMNS = ("user_id", "created_at", "ab_variant", *conversion.SEGMENTS.values())


def publish_report(
    users: DataFrame, events: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the report tables and return the summary. Each input is read once."""
    with warehouse.staged("funnel_events", events.drop("event_time")) as staged_events:
        funnel_users = with_furthest_stage(users.select(*_USER_COLUMNS), staged_events)
        funnel_users = warehouse.publish("funnel_users", funnel_users)
        tables = warehouse.publish_all(
            {
                "funnel_stages": compute_funnel_steps(funnel_users, staged_events),
                "funnel_cohorts": conversion.compute_cohort_conversion(funnel_users),
                "funnel_variants": conversion.compute_variant_conversion(funnel_users),
                "funnel_significance": conversion.compute_click_significance(
                    funnel_users
                ),
                "funnel_segments": conversion.segments(funnel_users),
                "revenue_by_plan": revenue.compute_revenue_by_plan(staged_events),
                "revenue_by_source": revenue.compute_revenue_by_source(
                    funnel_users, staged_events
                ),
            }
        )
        best_segments = [
            _best("segment", "converted", F.col("dimension") == name).alias(
                f"best_{name}"
            )
            for name in conversion.SEGMENTS
        ]
        best_variant = _best("ab_variant", "clicked", F.lit(True)).alias("best_variant")
        summary = combine_single_rows(
            funnel_users.agg(F.count("*").alias("total_users")),
            tables["funnel_segments"].agg(*best_segments),
            tables["funnel_variants"].agg(best_variant),
            revenue.compute_revenue_totals(staged_events),
        )
        return warehouse.publish("funnel_summary", summary)


def _best(label_column: str, success_column: str, condition: Column) -> Column:
    """Return an aggregate expression for the label with the highest success rate.

    Only rows matching ``condition`` are considered. Ties go to the smallest label.
    """
    sort_key = F.struct(
        -exact_ratio(success_column, "total_users"), F.col(label_column)
    )
    return F.min(F.when(condition, sort_key))[label_column]
