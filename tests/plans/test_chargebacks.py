from datetime import date

import pytest
from pyspark.sql import functions as F

from riskloom.plans.chargebacks import dashboard, jobs, marts
from riskloom.plans.chargebacks.scorecard import ScorecardTargets
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.support import list_data_files, export_csv, collect_sorted_tuples

PANEL_STATEMENTS = {
    "dashboard_key_figures": "dashboard_key_figures",
    "dashboard_trend": "chargeback_daily_metrics",
    "dashboard_categories_and_methods": "chargeback_mix",
    "dashboard_countries": "chargeback_top_countries",
    "dashboard_recent": "recent_chargebacks",
}


def refresh_dashboard(spark, data_dir, warehouse, **period):
    csv_paths = [
        export_csv(spark, data_dir, table) for table in ("payments", "chargebacks")
    ]
    return jobs.chargeback_dashboard_refresh(
        spark, *csv_paths, warehouse.root, **period
    )


def test_classification_runs_before_case_normalization(spark, landing):
    data_dir = landing(
        payments=[{"transaction_id": 1, "country_code": "ng"}],
        chargebacks=[{"transaction_id": 1, "reason_category": "Fraud"}],
    )
    facts_df = jobs.fct_chargebacks(spark, data_dir)
    columns = ("reason_category", "is_fraud_chargeback", "country_risk_level")
    assert collect_sorted_tuples(facts_df, *columns) == [("fraud", 0, "low")]


def test_rolling_windows_span_rows_not_calendar_days(spark, landing):
    data_dir = landing(
        payments=[{"created_at": f"2024-{month:02}-01"} for month in range(1, 9)],
        chargebacks=[{"chargeback_date": "2024-01-01"}],
    )
    summary = collect_sorted_tuples(
        jobs.chargeback_daily_summary(spark, data_dir), "day", "chargebacks_7d"
    )
    assert [count for _, count in summary] == [1] * 7 + [0]


def test_rebuild_overwrites_all_three_marts(spark, sample_dir, odd_dir, warehouse):
    for data_dir in (sample_dir, odd_dir):
        totals_df = jobs.chargeback_marts_build(spark, data_dir, warehouse.root)
    for (mart,) in collect_sorted_tuples(totals_df, "mart"):
        stored_df = (
            warehouse.existing_table(mart).read().drop("yyyymm", *marts.FACT_DETAILS)
        )
        assert_matches_sql(stored_df, load_sql(jobs.__package__, mart), odd_dir)
    fact_table = warehouse.existing_table("fct_chargebacks")
    detailed_df = jobs.fct_chargebacks(spark, odd_dir, detailed=True)
    assert fact_table.partition_by == "yyyymm" and set(marts.FACT_DETAILS) < set(
        detailed_df.columns
    )
    assert collect_sorted_tuples(
        fact_table.read().drop("yyyymm")
    ) == collect_sorted_tuples(detailed_df)


def test_dashboard_refresh_writes_every_panel(spark, any_dir, warehouse):
    refresh_dashboard(spark, any_dir, warehouse)
    for panel, sql_name in PANEL_STATEMENTS.items():
        assert_matches_sql(
            warehouse.table(panel).read(), load_sql(jobs.__package__, sql_name), any_dir
        )


@pytest.mark.parametrize(("whole_last_day", "counted"), [(False, 2), (True, 3)])
def test_period_ends_at_midnight_by_default(
    spark, landing, warehouse, whole_last_day, counted
):
    times = ["01 23:59", "02 00:00", "03 00:00", "03 00:01", "04 00:00"]
    data_dir = landing(payments=[{"created_at": f"2024-01-{time}"} for time in times])
    period = {"start_date": date(2024, 1, 2), "end_date": date(2024, 1, 3)}
    kpis_df = refresh_dashboard(
        spark, data_dir, warehouse, **period, whole_last_day=whole_last_day
    )
    assert kpis_df.first().total_transactions == counted


def test_daily_metrics_export_includes_header(spark, odd_dir, warehouse):
    metrics_df = jobs.chargeback_daily_metrics(spark, odd_dir, warehouse.root)
    (export_file,) = list_data_files(warehouse.path(jobs.DAILY_METRICS_EXPORT))
    assert export_file.read_text().splitlines()[0] == ",".join(metrics_df.columns)


def test_rate_equal_to_target_counts_as_missed(spark, landing):
    data_dir = landing(
        payments=[{"created_at": "2024-01-05", "is_3ds": True}] * 50,
        chargebacks=[{"chargeback_date": "2024-01-31"}],
    )
    scorecard_df = jobs.chargeback_monthly_scorecard(
        spark, data_dir, ScorecardTargets(chargeback_rate_below=2)
    )
    assert collect_sorted_tuples(scorecard_df, "chargeback_rate", "missed_targets") == [
        (2.0, ["chargeback_rate"])
    ]


def test_approx_customer_count_is_exact_at_low_cardinality(spark, any_dir):
    exact_sql = load_sql(jobs.__package__, "exact_unique_customers")
    assert_matches_sql(jobs.approx_unique_customers(spark, any_dir), exact_sql, any_dir)


def test_day_with_only_null_user_ids_has_zero_customers(spark, landing):
    data_dir = landing(payments=[{"created_at": "2024-01-01"}])
    assert collect_sorted_tuples(jobs.approx_unique_customers(spark, data_dir)) == [
        (date(2024, 1, 1), 1, 0, 0)
    ]


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    day_index = (F.col("id") / 40_000).cast("int")
    payments_df = spark.range(200_000).select(
        F.date_add(F.lit(date(2024, 1, 1)), 10 * day_index)
        .cast("timestamp_ntz")
        .alias("created_at"),
        (F.col("id") - 10_000 * day_index).alias("user_id"),
    )
    columns = ("day", "customers_day", "customers_30d")
    estimates = collect_sorted_tuples(
        dashboard.estimate_distinct_customers(payments_df), *columns
    )
    assert [row[1] for row in estimates] == pytest.approx([40_000] * 5, rel=0.05)
    expected_30d = [40_000, 70_000, 100_000, 100_000, 100_000]
    assert [row[2] for row in estimates] == pytest.approx(expected_30d, rel=0.05)
    duplicated_df = payments_df.union(payments_df).repartition(5)
    assert (
        collect_sorted_tuples(
            dashboard.estimate_distinct_customers(duplicated_df), *columns
        )
        == estimates
    )
