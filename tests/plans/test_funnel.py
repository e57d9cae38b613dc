import pytest

from riskloom.plans.funnel import jobs
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.support import collect_as_dict, export_csv, collect_sorted_tuples

REPORT_STATEMENTS = {
    "funnel_summary": "funnel_summary",
    "funnel_stages": "funnel_stages",
    "funnel_cohorts": "signup_cohorts",
    "funnel_variants": "ab_variant_results",
    "funnel_significance": "ab_significance",
    "funnel_segments": "funnel_segments",
    "revenue_by_plan": "revenue_by_plan",
    "revenue_by_source": "revenue_by_source",
}


def make_experiment_data(**variants):
    """Build users and click events from a (user count, click count) pair per variant."""
    assignments = [
        (variant, i < clicks)
        for variant, (size, clicks) in variants.items()
        for i in range(size)
    ]
    click_event = {"event_type": "email_clicked", "email_type": "welcome"}
    return {
        "app_users": [
            {"user_id": i, "ab_variant": variant}
            for i, (variant, _) in enumerate(assignments)
        ],
        "funnel_events": [
            click_event | {"user_id": i}
            for i, (_, clicked) in enumerate(assignments)
            if clicked
        ],
    }


def test_report_writes_every_table(spark, any_dir, warehouse):
    csv_paths = [
        export_csv(spark, any_dir, table) for table in ("app_users", "funnel_events")
    ]
    jobs.email_funnel_report(spark, *csv_paths, warehouse.root)
    for table, sql_name in REPORT_STATEMENTS.items():
        assert_matches_sql(
            warehouse.table(table).read(), load_sql(jobs.__package__, sql_name), any_dir
        )


def test_click_implies_open_in_rates_but_not_in_stage_counts(spark, landing):
    data_dir = landing(**make_experiment_data(control=(2, 1)))
    stage_counts = collect_as_dict(
        jobs.funnel_stages(spark, data_dir), "stage", "user_count"
    )
    assert (stage_counts["Email Opened"], stage_counts["Link Clicked"]) == (0, 1)
    assert collect_sorted_tuples(
        jobs.ab_variant_results(spark, data_dir), "opened", "clicked"
    ) == [(1, 1)]


def test_significance_matches_known_values(spark, landing):
    data_dir = landing(
        **make_experiment_data(control=(1_000, 100), variant_a=(1_000, 130))
    )
    result = jobs.ab_significance(spark, data_dir).first()
    assert (result.p_value, result.significant) == (0.0355, True)
    metrics = (result.lift, result.z_score, result.ci_lower, result.ci_upper)
    assert metrics == pytest.approx((30, 2.1027, 0.2067, 5.7933), abs=1e-4)


def test_result_is_not_significant_without_clicks(spark, landing):
    result_df = jobs.ab_significance(
        spark, landing(**make_experiment_data(control=(3, 0), variant_a=(3, 0)))
    )
    assert collect_sorted_tuples(
        result_df, "lift", "z_score", "p_value", "significant"
    ) == [(0, 0, 1, False)]


def test_significance_is_empty_without_control_group(spark, landing):
    assert jobs.ab_significance(
        spark, landing(**make_experiment_data(variant_a=(3, 1)))
    ).isEmpty()
