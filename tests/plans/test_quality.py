from datetime import datetime

import pytest

from riskloom.plans.quality import checks, jobs, monitor
from riskloom.plans.quality.expectations import QualityPolicy, TableExpectations
from tests.support import get_physical_plan, collect_sorted_tuples

PASSING_EXPECTATIONS = TableExpectations(
    "shops", ("duplicates", "schema"), column_types={"id": "bigint"}
)
WARNING_EXPECTATIONS = TableExpectations(
    "shops", ("values",), allowed_values={"platform": ("app",)}
)
FAILING_EXPECTATIONS = TableExpectations(
    "shops", ("referential",), parents={"account_id": "app_users.user_id"}
)
MISSING_TABLE_EXPECTATIONS = TableExpectations(
    "nowhere", ("freshness",), max_age_hours=1
)


@pytest.fixture
def data_dir(landing):
    shop = {"account_id": 9, "platform": "web", "created_at": "2024-06-30 11:00:01"}
    return landing(shops=[shop | {"id": 1}, shop | {"id": 2}])


@pytest.mark.parametrize(
    ("tables", "alert"),
    [
        ((PASSING_EXPECTATIONS,), ("all_passed", 2, 0, 0, 99.95)),
        ((WARNING_EXPECTATIONS,), ("alert_warnings", 0, 0, 1, 0.0)),
        (
            (FAILING_EXPECTATIONS, WARNING_EXPECTATIONS, PASSING_EXPECTATIONS),
            ("alert_failures", 2, 1, 1, 66.64),
        ),
    ],
)
def test_run_emits_one_alert_for_highest_severity(
    spark, data_dir, warehouse, tables, alert
):
    jobs.data_quality_run(spark, data_dir, warehouse.root, policy=QualityPolicy(tables))
    alerts_df = monitor.alerts_table(warehouse).read().drop("checked_at", "problems")
    assert collect_sorted_tuples(alerts_df) == [alert]


def test_check_error_is_isolated_and_details_are_recorded(spark, data_dir, warehouse):
    jobs.data_quality_run(
        spark,
        data_dir,
        warehouse.root,
        policy=QualityPolicy((MISSING_TABLE_EXPECTATIONS, FAILING_EXPECTATIONS)),
    )
    missing_table_result, referential_result = collect_sorted_tuples(
        monitor.results_table(warehouse).read(), "table_name", "details"
    )
    assert missing_table_result[1][0].startswith("could not run")
    assert referential_result == (
        "shops",
        ["account_id is not in app_users.user_id in 2 rows"],
    )


@pytest.mark.parametrize(("second", "verdict"), [(0, (24, True)), (1, (25, False))])
def test_freshness_age_is_truncated_to_whole_hours(spark, data_dir, second, verdict):
    policy = QualityPolicy((TableExpectations("shops", max_age_hours=24),))
    freshness_df = jobs.freshness_check(
        spark, data_dir, datetime(2024, 7, 1, 12, 0, second), policy
    )
    assert collect_sorted_tuples(freshness_df, "hours_old", "passed") == [verdict]


def test_duplicate_check_supports_composite_keys(spark, data_dir):
    policy = QualityPolicy(
        (TableExpectations("shops", unique_key=("account_id", "platform")),)
    )
    duplicates_df = jobs.duplicate_keys(spark, data_dir, policy)
    assert collect_sorted_tuples(duplicates_df) == [
        ("shops", '{"account_id":9,"platform":"web"}', 2, 2)
    ]


def test_rows_with_same_value_in_different_columns_are_distinct(spark, landing):
    variants = [
        {"os_name": "ab"},
        {"os_version": "ab"},
        {"os_name": "a", "os_version": "b"},
    ]
    data_dir = landing(devices=[row | {"device_id": 1} for row in [*variants, {}, {}]])
    assert collect_sorted_tuples(jobs.duplicate_keys(spark, data_dir)) == [
        ("devices", "1", 5, 4)
    ]


@pytest.mark.parametrize(("listed", "is_narrowed"), [(2, True), (1, False)])
def test_duplicates_match_with_and_without_semi_join_prefilter(
    spark, landing, monkeypatch, listed, is_narrowed
):
    monkeypatch.setattr(checks, "MAX_LISTED_KEYS", listed)
    rows = [(None, "a"), (None, "b"), (1, "a"), (1, "a"), (2, "a")]
    data_dir = landing(
        devices=[{"device_id": key, "os_name": name} for key, name in rows]
    )
    policy = QualityPolicy((TableExpectations("devices", unique_key=("device_id",)),))
    duplicates_df = jobs.duplicate_keys(spark, data_dir, policy)
    assert ("LeftSemi" in get_physical_plan(duplicates_df)) == is_narrowed
    assert collect_sorted_tuples(duplicates_df) == [
        ("devices", None, 2, 2),
        ("devices", "1", 2, 1),
    ]
