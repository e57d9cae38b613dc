"""Boundary and tie-breaking tests with hand-computed expected results. All data is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from riskloom.cli import discover_jobs
from tests.support import collect_as_dict, collect_sorted_tuples


@pytest.fixture
def run(spark, landing):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, landing(**tables)
    )


def table(columns, *rows, **constants):
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]


def with_sequential_ids(id_column, rows):
    return [row | {id_column: row_id} for row_id, row in enumerate(rows, 1)]


def make_activity_logs(event_name, *entries):
    rows = [(created_at, json.dumps(properties)) for created_at, properties in entries]
    return with_sequential_ids(
        "id", table("created_at properties", *rows, event_name=event_name)
    )


def checkpoints(*states):
    def make_properties(day, is_finished):
        base_properties = {"table_name": "t", "last_max_id": day}
        return base_properties | {
            "sync_date": f"2024-06-{day:02}",
            "is_finished": is_finished,
        }

    return make_activity_logs(
        "sync_checkpoint",
        *[(created_at, make_properties(*state)) for created_at, *state in states],
    )


def signups(columns, *rows):
    return with_sequential_ids(
        "user_id", table(columns, *rows, signup_timestamp="2024-01-01")
    )


def test_user_risk_signals_avoid_join_fan_out(run):
    signals_df = run(
        "user_risk_signals",
        app_users=table("user_id created_at", (1, "2024-06-30 23:59"), (2, None)),
        payments=table(
            "transaction_id amount country_code",
            *[(1, "10", "DE"), (1, "20", "de"), (2, None, None), (None, "99", "FR")],
            user_id=1,
        ),
        fraud_labels=table("is_confirmed", (True,), (None,), user_id=1),
        devices=table(
            "device_id is_rooted", (1, True), (2, None), (None, True), user_id=1
        ),
    )
    assert collect_sorted_tuples(signals_df) == [
        (1, 1, 3, 0, 30, 15.0, 2, 0, 2, 1, None, 2, 0, 1),
        (2, None, 0, 0, 0, 0.0, 0, 0, 0, 0, None, 0, 0, 0),
    ]


def test_detection_latency_truncates_toward_zero_and_account_age_uses_calendar_days(
    run,
):
    timestamps = [
        "2024-01-02 00:59:59",
        "2024-01-02 01:00",
        "2024-01-01 23:00:01",
        "2024-01-01 22:30",
    ]
    events_df = run(
        "fct_fraud_events",
        app_users=table(
            "user_id created_at", (1, "2024-01-01 23:59"), (2, "2020-01-01")
        ),
        payments=table("transaction_id user_id created_at", (1, 2, "2024-01-02")),
        fraud_labels=with_sequential_ids(
            "fraud_event_id",
            table("detected_at", *zip(timestamps), transaction_id=1, user_id=1),
        ),
    )
    columns = ("fraud_event_id", "detection_latency_hours", "account_age_at_fraud")
    assert collect_sorted_tuples(events_df, *columns) == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 0, 1),
        (4, -1, 1),
    ]


def test_staging_tests_count_failing_values_and_rows_separately(run):
    payments = table(
        "transaction_id user_id status",
        *[(1, None, "Failed")] * 3,
        *[(2, 1, None), (None, None, "lost")],
        amount="1",
    )
    failed_df = run("fraud_staging_tests", payments=payments).filter("NOT passed")
    assert collect_sorted_tuples(
        failed_df, "column_name", "failures", "failing_rows"
    ) == [
        ("status", 1, 3),
        ("transaction_id", 1, 3),
        ("user_id", 3, 3),
    ]


def test_daily_monitoring_deduplicates_transactions_to_earliest_day(run):
    daily_df = run(
        "fraud_monitoring_daily",
        payments=table(
            "transaction_id created_at",
            (1, "2024-01-01"),
            (1, "2024-01-02"),
            (2, "2024-01-01"),
        ),
        fraud_labels=table(
            "transaction_id fraud_source", (1, "rule"), (1, "rule"), (2, "Rule")
        ),
        chargebacks=table("transaction_id", (2,), (2,)),
    )
    assert collect_sorted_tuples(daily_df) == [
        (date(2024, 1, 1), 2, 2, 1, 1, 100.0, 50.0, 50.0)
    ]


def test_blocking_risk_tier_also_blocks_higher_tiers(run):
    # Users 1, 2 and 3 have risk scores of 20, 30 and 50.
    tiers_df = run(
        "risk_tier_backtest",
        app_users=table("user_id", (1,), (2,), (3,)),
        devices=table("device_id user_id", (1, 1), (3, 3), is_emulator=True),
        fraud_labels=table(
            "fraud_event_id user_id transaction_id",
            (1, 2, None),
            (2, 3, 3),
            is_confirmed=True,
        ),
        payments=table("transaction_id user_id", (1, 1), (2, 2), (3, 3), (3, 3)),
    )
    assert collect_sorted_tuples(tiers_df) == [
        ("high", 1, 1, 100.0, 100.0, 0.0),
        ("low", 1, 0, 0.0, 100.0, 100.0),
        ("medium", 1, 0, 0.0, 100.0, 50.0),
    ]


def test_device_rings_are_transitive_and_count_unshared_devices(run):
    user_device_pairs = [
        (5, 10),
        (3, 10),
        (5, 11),
        (7, 11),
        (7, 12),
        (8, 13),
        (8, None),
        (9, None),
    ]
    rings_df = run(
        "shared_device_rings",
        payments=table("user_id device_id", *user_device_pairs, transaction_id=1),
        fraud_labels=table("user_id is_confirmed", (7, True), (7, True), (5, False)),
    )
    assert collect_sorted_tuples(rings_df) == [
        (user_id, 3, 3, 3, 1) for user_id in (3, 5, 7)
    ]


def test_latency_percentiles_are_not_interpolated(run):
    detection_times = [(f"2024-01-01 {hour:02}:59",) for hour in range(1, 11)]
    percentiles_df = run(
        "detection_latency_percentiles",
        payments=table("transaction_id created_at", (1, "2024-01-01")),
        fraud_labels=table(
            "detected_at",
            *detection_times,
            (None,),
            transaction_id=1,
            fraud_source="rule",
        ),
    )
    assert collect_sorted_tuples(percentiles_df) == [("rule", 10, 10, 5, 9, 10)]


def test_country_risk_uses_raw_country_code(run):
    payments = table(
        "country_code created_at",
        ("NG", "2024-06-30"),
        ("ng", "2024-06-29"),
        ("IN", None),
    )
    staged_df = run(
        "payments_staging",
        payments=with_sequential_ids("transaction_id", payments),
        chargebacks=table("transaction_id", (1,), (1,)),
    )
    columns = (
        "country_code",
        "transaction_day_of_week",
        "has_chargeback",
        "country_risk_level",
    )
    assert collect_sorted_tuples(staged_df, *columns) == [
        ("IN", None, False, "medium"),
        ("NG", 1, True, "high"),
        ("NG", 7, False, "low"),
    ]


def test_chargeback_breakdown_percentages_round_half_up(run):
    rows = [("fraud", True), *[("Fraud", None)] * 15]
    chargebacks = table("reason_category dispute_won", *rows, amount="2")
    breakdown_df = run("chargeback_by_dimension", chargebacks=chargebacks)
    assert collect_sorted_tuples(
        breakdown_df.filter("dimension = 'reason_category'")
    ) == [("reason_category", "fraud", 16, 32, 30, 6.3, 6.3)]


def test_segment_risk_is_relative_to_all_other_rows_and_ties_break_by_name(run):
    risk_drivers_df = run(
        "chargeback_risk_drivers",
        payments=table("plan", *zip(["pro", "pro", "basic", None, None, None])),
        chargebacks=table(
            "plan reason_category", ("pro", "fraud"), ("legacy", "Fraud")
        ),
    )
    assert collect_sorted_tuples(
        risk_drivers_df.filter("dimension = 'plan'").drop("dimension")
    ) == [
        ("basic", 1, 0, 0, 0.0, 0.0, 0.0, 3),
        ("legacy", 0, 1, 0, None, None, None, 1),
        ("pro", 2, 1, 1, 50.0, 2.0, None, 2),
    ]


def test_funnel_counts_only_welcome_email_as_opened_and_allows_skipped_stages(run):
    events = [(1, "email_clicked", "promo"), (2, "email_opened", "welcome")]
    events += [(3, "paid_conversion", None), (4, "trial_started", None)]
    stages_df = run(
        "user_furthest_stage",
        app_users=table("user_id", (1,), (2,), (3,)),
        funnel_events=table("user_id event_type email_type", *events),
    )
    assert collect_sorted_tuples(stages_df) == [
        (1, 0, "Signup Only"),
        (2, 2, "Opened"),
        (3, 5, "Paid"),
    ]


def test_email_features_for_simple_addresses(run):
    rows = signups(
        "email", ("a.b1@voidpost.example@x",), ("aa@postbay.example",), (None,)
    )
    assert collect_sorted_tuples(run("signup_email_features", signups=rows)) == [
        (1, 4, 2.0, 0.25, 1, 1, 1, 0, 5.5),
        (2, 2, 0.0, 0.0, 0, 0, 0, 1, 0.0),
        (3, 0, 0.0, 0.0, 0, 0, 0, 0, 1.0),
    ]


def test_behavior_flag_thresholds_are_exclusive(run):
    rows = signups(
        "typing_speed_cpm form_fill_time_seconds session_duration_seconds mouse_movements",
        *[
            (600, 10, 30, 50),
            (601, 9, 29, 50),
            (201, None, None, 49),
            (0, None, None, None),
        ],
    )
    columns = ("user_id", "typing_speed_category", "behavior_risk_score")
    actual = collect_sorted_tuples(
        run("signup_behavior_features", signups=rows), *columns
    )
    assert actual == [(1, 2, 0), (2, 3, 7), (3, 1, 2), (4, None, 0)]


def test_context_flag_thresholds_are_exclusive(run):
    rows = signups(
        "signup_timestamp ip_signup_count_24h device_signup_count_24h ip_country",
        *[("2024-06-28 00:59", 3, 2, None), ("2024-06-29 05:59", 4, 3, "NG")],
    )
    flag_columns = (
        "is_weekend",
        "is_night_signup",
        "high_ip_velocity",
        "high_device_velocity",
    )
    features_df = run("signup_context_features", signups=rows)
    assert collect_sorted_tuples(
        features_df, *flag_columns, "velocity_score", "geo_risk_score"
    ) == [
        (0, 0, 0, 0, 7, 0),
        (1, 1, 1, 1, 10, 3),
    ]


def test_signup_velocity_includes_window_bounds_and_ties_but_excludes_current_row(run):
    timestamps = [
        "2024-01-01",
        "2024-01-02",
        "2024-01-02",
        "2024-01-02 00:00:00.000001",
    ]
    rows = signups(
        "signup_timestamp ip_address", *[(ts, "192.0.2.1") for ts in timestamps]
    )
    velocity_df = run("signup_velocity_24h", signups=rows)
    columns = ("user_id", "ip_signups_24h", "device_signups_24h")
    assert collect_sorted_tuples(velocity_df, *columns) == [
        (1, 0, 0),
        (2, 2, 0),
        (3, 2, 0),
        (4, 2, 0),
    ]


def test_correlation_is_signed_and_null_for_constant_feature(run):
    rows = signups("is_fraud bio_length", (True, 0), (False, 8), (False, 8), (None, 99))
    correlations = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(run("feature_label_correlation", signups=rows))
    }
    assert correlations["bio_length"] == (3, pytest.approx(-1), True)
    assert correlations["is_vpn"] == (3, None, False)


def test_drift_uses_baseline_deciles_and_only_complete_months(run):
    baseline_rows = [("2024-03-31 23:59", length) for length in (1, 1, 1, 2)]
    monitored_rows = [
        ("2024-04-01", 0),
        ("2024-04-30", 2),
        ("2024-05-01", 1),
        ("2024-07-01", 9),
    ]
    rows = signups("signup_timestamp bio_length", *baseline_rows, *monitored_rows)
    drift_df = run("signup_drift_monitor", signups=rows)
    assert collect_sorted_tuples(
        drift_df.filter("signal = 'bio_length'").drop("signal")
    ) == [
        (date(2024, 4, 1), 4, 2, pytest.approx(0.274653), True),
        (date(2024, 5, 1), 4, 1, pytest.approx(2.027150), True),
    ]
    assert set(
        collect_sorted_tuples(drift_df.filter("signal = 'is_vpn'"), "psi", "drifted")
    ) == {(0.0, False)}


def test_lineage_impact_uses_shortest_path_in_cyclic_graph(run):
    statements = [
        f"INSERT INTO {dst} SELECT * FROM {src}"
        for src, dst in ("ab", "bc", "ca", "aC")
    ]
    logs = make_activity_logs(
        "sql_executed", *[(None, {"sql": statement}) for statement in statements]
    )
    impact_rows = collect_sorted_tuples(run("lineage_impact", activity_logs=logs))
    hops_by_pair = {source + affected: hops for source, affected, hops in impact_rows}
    assert hops_by_pair == {"ab": 1, "ac": 1, "bc": 1, "ba": 2, "ca": 1, "cb": 2}


def test_only_success_status_resets_failure_streak(run):
    statuses_by_job = {
        "a": ["failed", "failed", None],
        "b": ["failed", "success", "odd", "failed"],
    }
    entries = [
        (f"2024-06-0{day}", {"job": job_name, "sql": "SELECT 1", "status": status})
        for job_name, history in statuses_by_job.items()
        for day, status in enumerate(history, 1)
    ]
    health_df = run(
        "job_health_alerts", activity_logs=make_activity_logs("sql_executed", *entries)
    )
    columns = ("job_name", "failure_streak", "alert")
    assert collect_sorted_tuples(health_df, *columns) == [
        ("a", 2, "escalate"),
        ("b", 1, "failure"),
    ]


def test_recent_checkpoints_start_at_midnight_seven_days_ago(run):
    logs = checkpoints(("2024-06-23 23:59:59", 1, True), ("2024-06-24", 2, True))
    assert collect_sorted_tuples(
        run("sync_recent_checkpoints", activity_logs=logs), "last_max_id"
    ) == [(2,)]


def test_missing_dates_exclude_unfinished_syncs(run):
    logs = checkpoints(*[("2024-07-01", day, day != 3) for day in (1, 3, 6, 7)])
    missing_dates = collect_sorted_tuples(
        run("sync_missing_dates", activity_logs=logs).drop("table_name")
    )
    assert [[day.day for day in row] for row in missing_dates] == [
        [2, 2, 2],
        [4, 4, 5],
        [5, 4, 5],
    ]


def test_sync_is_stalled_only_after_more_than_24_hours(run):
    just_over_24h_ago = "2024-06-30 11:59:59"
    logs = checkpoints(
        ("2024-06-30 12:00", 1, False),
        (just_over_24h_ago, 2, False),
        *[(just_over_24h_ago, 3, False), (just_over_24h_ago, 3, True)],
    )
    stalled_df = run("sync_stalled", activity_logs=logs)
    assert collect_sorted_tuples(stalled_df, "last_max_id", "hours_stalled") == [
        (2, 24)
    ]


def test_ten_latest_backfills_break_ties_by_id_and_report_latest_status(run):
    def make_properties(backfill_id, status, **extra_fields):
        return {
            "backfill_id": backfill_id,
            "table_name": "t",
            "status": status,
            **extra_fields,
        }

    entries = [
        ("2024-06-01", make_properties(backfill_id, "in_progress"))
        for backfill_id in "kjihgfedcba"
    ]
    entries.append(
        ("2024-06-02", make_properties("j", "failed", error_message="é" * 1_001))
    )
    history_df = run(
        "backfill_history",
        activity_logs=make_activity_logs("backfill_status", *entries),
    )
    assert collect_as_dict(history_df, "position", "backfill_id") == dict(
        enumerate("abcdefghij", 1)
    )
    finished_df = history_df.filter("completed_at IS NOT NULL")
    assert collect_sorted_tuples(finished_df, "status", "error_message") == [
        ("failed", "é" * 1_000)
    ]


def test_top_shops_count_only_same_account_orders_on_complete_days(run):
    shops = [(1, "2024-06-30 23:00"), (2, "2020-01-01"), (3, "2024-07-01")]
    orders = [(1, 7, "2024-06-30"), (1, 7, "2024-06-29"), (1, 7, "2024-07-01")]
    orders += [(2, 7, "2024-06-01"), (2, 7, "2024-05-31 23:59"), (2, 8, "2024-06-10")]
    top_shops_df = run(
        "top_shops_30d",
        shops=table(
            "id created_at", *shops, account_id=7, platform="web", enabled=True
        ),
        payments=table("shop_id account_id created_at", *orders),
    )
    assert collect_sorted_tuples(top_shops_df) == [
        (1, 1, "web", 1, 1),
        (2, 2, "web", 1, 30),
    ]


def test_sending_totals_start_exactly_thirty_days_ago(run):
    rows = [("campaign", "2024-06-01 12:00"), ("campaign", "2024-06-01 11:59:59")]
    rows += [
        ("automation", "2025-01-01"),
        ("transactional", None),
        ("test", "2024-07-01"),
    ]
    mailings = with_sequential_ids(
        "id", table("type created_at", *rows, account_id=1, status="sent")
    )
    assert collect_sorted_tuples(run("sending_totals", mailings=mailings)) == [
        (1, 1, 0)
    ]


def test_campaign_growth_skips_empty_months_and_rounds_away_from_zero(run):
    rows = (
        [("2024-01-31", "sent")] * 32
        + [("2024-03-01", "sent")] * 31
        + [("2024-03-01", "Sent")]
    )
    mailings = with_sequential_ids(
        "id", table("created_at status", *rows, account_id=1, type="campaign")
    )
    assert collect_sorted_tuples(run("campaign_monthly_trend", mailings=mailings)) == [
        (date(2024, 1, 1), 32, 32, None, None, 100.0),
        (date(2024, 3, 1), 32, 31, 32, -3.13, 96.88),
    ]


def test_values_that_only_resemble_pseudonyms_are_flagged_as_residual_pii(run):
    versions = [(1, 1, "anon_X", None)] * 2 + [(2, 1, "ANON_X", "deleted_1@b.example")]
    versions += [(3, 1, "ANON_X", "deleted_1@anonymized.local"), (4, 2, "Kept", None)]
    residual_pii_df = run(
        "erasure_leftovers",
        app_users=table("user_id anonymized_at", (1, "2024-01-01"), (2, None)),
        contact_versions=table(
            "version_id account_id name email", *versions, contact_id=1
        ),
    )
    assert collect_sorted_tuples(residual_pii_df) == [
        (1, datetime(2024, 1, 1), 2, 1, ["email", "name"])
    ]


def test_value_limits_are_inclusive(run):
    rows = [(None, "0", None), (1, "1000000", "Failed"), *[(1, None, "failed")] * 98]
    checks_df = run("value_checks", payments=table("user_id amount status", *rows))
    assert collect_sorted_tuples(
        checks_df.filter("table_name = 'payments'").drop("table_name", "check_type")
    ) == [
        ("amount", 0, None, 0, Decimal(1_000_000), None, True),
        ("status", 1, None, None, None, ["Failed"], False),
        ("user_id", 1, 1.0, None, None, None, True),
    ]


def test_schema_check_reports_missing_columns_and_type_mismatches(run):
    assert collect_sorted_tuples(run("schema_check").filter("outcome <> 'ok'")) == [
        ("app_users", "status", "string", None, "missing"),
        ("payments", "amount", "double", "decimal(12,2)", "type_mismatch"),
    ]


def test_orphan_check_ignores_null_foreign_keys_and_duplicate_parent_keys(run):
    orphans_df = run(
        "orphan_keys",
        devices=table("device_id", (1,), (1,), (None,)),
        payments=table("device_id", (1,), (2,), (2,), (None,)),
    )
    assert collect_sorted_tuples(orphans_df.filter("NOT passed")) == [
        ("payments", "device_id", "devices.device_id", 3, 2, 1, False)
    ]


def test_daily_activity_starts_at_midnight_thirty_days_ago(run):
    events = [
        ("2024-05-31 23:59:59", "login"),
        ("2024-06-01", "login"),
        ("2024-06-01", "Login"),
    ]
    logs = with_sequential_ids(
        "id", table("created_at event_name", *events, events[1], (None, "login"))
    )
    assert collect_sorted_tuples(run("activity_daily_counts", activity_logs=logs)) == [
        (date(2024, 6, 1), "Login", 1),
        (date(2024, 6, 1), "login", 2),
    ]


def test_user_funnel_requires_page_view_and_breaks_ties_by_id_nulls_last(run):
    steps = ("page_view", "purchase")
    events = [
        (user_id, step, "2024-06-24") for user_id in (None, 2, 1) for step in steps
    ]
    events += [(3, "purchase", "2024-06-25"), (3, "page_view", "2024-06-23 23:59:59")]
    logs = with_sequential_ids("id", table("user_id event_name created_at", *events))
    buyers_df = run("activity_user_funnel", activity_logs=logs)
    assert collect_sorted_tuples(buyers_df) == [
        (1, 1, 1, 0, 1),
        (2, 2, 1, 0, 1),
        (3, None, 1, 0, 1),
    ]


def test_activity_by_source_uses_first_top_level_source_key(run):
    properties = [
        '{"source":"first2","x":{"k":1,"k":2},"source":"second2"}',
        '{"source":"first\\u0032"}',
        '{"x":{"source":"nested"}}',
        '{"source":7}',
        '{"source":"cut off"',
        None,
    ]
    rows = table(
        "properties", *zip(properties), event_name="login", created_at="2024-06-30"
    )
    sources_df = run(
        "activity_by_source", activity_logs=with_sequential_ids("id", rows)
    )
    assert collect_sorted_tuples(sources_df) == [(None, 1), ("", 3), ("first2", 2)]
