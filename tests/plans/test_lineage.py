import json
from functools import partial

import pytest

from riskloom.clock import DEFAULT_AS_OF
from riskloom.plans.lineage import jobs, value_tiers
from riskloom.plans.lineage.events import EventLog
from riskloom.plans.lineage.runs import input_tables, output_tables
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.functions.evaluation import evaluate
from tests.support import collect_as_dict, list_data_files, collect_sorted_tuples

EXPECTED_TABLES_BY_STATEMENT = {
    "SELECT * FROM shops WHERE id = 1": (["shops"], []),
    "select 1 from Raw.Orders o\njoin shops s on 1 JOIN SHOPS": (
        ["raw.orders", "shops"],
        [],
    ),
    "CREATE TABLE totals AS SELECT * FROM (SELECT 1 FROM orders)": (
        ["orders"],
        ["totals"],
    ),
    "create or  replace table a as select 1; insert\tinto b select 2": ([], ["a", "b"]),
    f"SELECT {'x, ' * 50_000} y FROM far_down": (["far_down"], []),
}


def test_extracts_input_and_output_tables_from_sql(spark):
    expected_inputs, expected_outputs = map(
        list, zip(*EXPECTED_TABLES_BY_STATEMENT.values())
    )
    assert (
        evaluate(spark, input_tables, list(EXPECTED_TABLES_BY_STATEMENT), "string")
        == expected_inputs
    )
    assert (
        evaluate(spark, output_tables, list(EXPECTED_TABLES_BY_STATEMENT), "string")
        == expected_outputs
    )


@pytest.mark.parametrize(
    ("skip", "names"), [(False, ["a", "b", "real"]), (True, ["real"])]
)
def test_ctes_can_be_excluded_from_input_tables(spark, skip, names):
    statement = "WITH a AS (SELECT 1 FROM real), b AS(SELECT 1 FROM a) SELECT 1 FROM b"
    extract_inputs = partial(input_tables, skip_subqueries=skip)
    assert evaluate(spark, extract_inputs, [statement], "string") == [names]


def test_writes_one_json_event_per_run_idempotently(spark, odd_dir, warehouse):
    for _ in range(2):
        runs_df = jobs.lineage_run_events(spark, odd_dir, warehouse.root)
    assert_matches_sql(
        runs_df, load_sql(jobs.__package__, "lineage_run_events"), odd_dir
    )
    lines = [
        line
        for file in list_data_files(warehouse.root)
        for line in file.read_text().splitlines()
    ]
    for event in map(json.loads, lines):
        assert event["eventType"] == "COMPLETE"
        assert event.keys() >= {"job", "inputs", "outputs", "metadata"}


def test_failed_step_is_logged_and_reraises(warehouse):
    log = EventLog(warehouse, "steps")
    with pytest.raises(KeyError), log.step("load", ["a"], "b"):
        raise KeyError
    assert collect_sorted_tuples(log.runs(), "job_name", "status", "output_tables") == [
        ("load", "failed", ["b"])
    ]


def test_value_tier_etl_records_table_and_column_lineage(spark, odd_dir, warehouse):
    jobs.value_tier_summary_etl(spark, odd_dir, warehouse.root)
    staging_table = value_tiers.STAGING_TABLE
    fact_table = value_tiers.FACT_TABLE
    log = value_tiers.event_log(warehouse)
    assert collect_sorted_tuples(log.runs(), "input_tables", "output_tables") == [
        ([fact_table], [value_tiers.SUMMARY_TABLE]),
        (["payments", "app_users"], [staging_table]),
        ([staging_table], [fact_table]),
    ]
    outputs_df = log.read().selectExpr("inline(outputs)")
    assert collect_as_dict(outputs_df, "name", "columnLineage")[fact_table] == {
        "transaction_id": [f"{staging_table}.transaction_id"],
        "value_tier": [f"{staging_table}.amount"],
    }
    assert set(
        collect_sorted_tuples(warehouse.table(fact_table).read(), "_etl_loaded_at")
    ) == {(DEFAULT_AS_OF,)}


def test_alerts_are_based_on_latest_runs_per_job(spark, landing):
    statuses_by_job = {
        "escalate": ["success", "failed", "failed"],
        "failure": ["failed", "success", "failed"],
        "none": ["failed", "failed", "success"],
        "slow": ["success"],
    }
    runs = [
        (job, status)
        for job, statuses in statuses_by_job.items()
        for status in statuses
    ]
    activity_logs = [
        {
            "id": i,
            "event_name": "sql_executed",
            "properties": json.dumps({"job": job, "status": status, "sql": ""}),
            "created_at": "2024-06-01 00:00",
            "updated_at": "2024-06-01 00:06" if job == "slow" else "2024-06-01 00:05",
        }
        for i, (job, status) in enumerate(runs)
    ]
    alerts_df = jobs.job_health_alerts(spark, landing(activity_logs=activity_logs))
    assert collect_as_dict(alerts_df, "job_name", "alert") == {
        job: job for job in statuses_by_job
    }
