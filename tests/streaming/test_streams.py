"""Test that streams match batch results despite out-of-order data, restarts and batch replays."""

import json
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from riskloom.plans.signups.jobs import signup_model_scoring
from riskloom.plans.signups.training import PRIMARY, TrainingSettings
from riskloom.sources.warehouse import Table, Warehouse
from riskloom.sql_files import load_sql
from riskloom.streaming import (
    activity,
    audit,
    jobs,
    quarantine,
    signups,
    totals,
    velocity,
)
from riskloom.streaming.runtime import BATCH_ID, StreamSettings
from tests.comparison import assert_same_rows, run_sql
from tests.support import list_data_files, make_landing_table, collect_sorted_tuples

STREAMS = [
    pytest.param(
        jobs.stream_activity_sync,
        ["activity_logs"],
        activity.copied_activity,
        load_sql("riskloom.streaming", "activity_by_day"),
        id="activity",
    ),
    pytest.param(
        jobs.stream_payment_velocity,
        ["payments"],
        lambda warehouse: velocity.alerts_table(warehouse).read().drop("yyyymm"),
        load_sql("riskloom.streaming", "velocity_alerts"),
        id="velocity",
    ),
    pytest.param(
        jobs.stream_signup_scores,
        ["signups"],
        lambda warehouse: signups.decisions_table(warehouse)
        .read()
        .drop("risk_flags", "scored_at"),
        load_sql("riskloom.plans.signups", "signup_rule_scores"),
        id="signups",
    ),
    pytest.param(
        jobs.stream_campaigns_upsert,
        ["mailings"],
        lambda warehouse: totals.campaigns_table(warehouse).read(),
        load_sql("riskloom.plans.mailings", "campaign_monthly_counts"),
        id="campaigns",
    ),
    pytest.param(
        jobs.stream_user_audit,
        ["contact_versions"],
        lambda warehouse: audit.live_audit_table(warehouse).read(),
        load_sql("riskloom.plans.accounts", "user_audit_trail"),
        id="audit",
    ),
    pytest.param(
        jobs.stream_chargeback_alerts,
        ["payments", "chargebacks"],
        lambda warehouse: totals.chargeback_rates_table(warehouse).read(),
        load_sql("riskloom.streaming", "chargeback_alerts"),
        id="chargebacks",
    ),
]


@pytest.fixture
def new_inbox(tmp_path_factory):
    return lambda: tmp_path_factory.mktemp("inbox")


def write_input_file(inbox, arrow_table):
    pq.write_table(arrow_table, inbox / f"{uuid4().hex}.parquet")


def remove_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash just after a batch wrote its output."""
    commit = max(Path(warehouse.root).glob("stream_progress/*/commits/[0-9]"))
    for file in commit.parent.glob(f"*{commit.name}*"):
        file.unlink()


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize(("start", "tables", "read_result", "statement"), STREAMS)
def test_stream_matches_sql_with_out_of_order_input_and_replay(
    spark, odd_dir, warehouse, new_inbox, start, tables, read_result, statement
):
    inboxes = [new_inbox() for _ in tables]
    for batch_index in range(3):
        for inbox, table in zip(inboxes, tables):
            source_table = pq.read_table(f"{odd_dir}/{table}.parquet")
            shuffled_indices = Random(0).sample(
                range(len(source_table)), len(source_table)
            )
            write_input_file(inbox, source_table.take(shuffled_indices[batch_index::3]))
        start(spark, *inboxes, warehouse.root).awaitTermination()
        if batch_index == 1:
            remove_last_commit(warehouse)
    start(spark, *inboxes, warehouse.root).awaitTermination()

    result = read_result(warehouse).drop(BATCH_ID).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(statement, odd_dir).select(result.column_names))


def test_late_version_corrects_only_next_version(spark, warehouse, new_inbox):
    inbox = new_inbox()
    table = audit.live_audit_table(warehouse)

    def ingest_versions(*versions):
        rows = [
            {"contact_id": 1, "version_id": version, "role": role}
            for version, role in versions
        ]
        write_input_file(inbox, make_landing_table("contact_versions", rows))
        jobs.stream_user_audit(spark, inbox, warehouse.root).awaitTermination()
        return collect_sorted_tuples(
            table.read(), "version_id", "old_value", "new_value"
        )

    assert ingest_versions((1, "a"), (3, "b")) == [(3, "a", "b")]
    assert ingest_versions((3, "b"), (4, None)) == [(3, "a", "b"), (4, "b", None)]
    unaffected_files = list_data_files(f"{table.path}/{BATCH_ID}=1")
    assert ingest_versions((2, "b")) == [(2, "a", "b"), (4, "b", None)]
    assert unaffected_files <= list_data_files(table.path)


def test_late_payment_triggers_alerts_for_windows_crossing_threshold(
    spark, warehouse, new_inbox
):
    inbox = new_inbox()
    for timestamps in (
        ["2024-01-01 00:00"] * 20,
        ["2024-06-01 00:00"],
        [None],
        ["2024-01-01 22:59"],
    ):
        rows = [
            {"transaction_id": 1, "user_id": 1, "created_at": ts} for ts in timestamps
        ]
        write_input_file(inbox, make_landing_table("payments", rows))
        jobs.stream_payment_velocity(spark, inbox, warehouse.root).awaitTermination()
    assert collect_sorted_tuples(
        velocity.alerts_table(warehouse).read(), "window_start", "txn_count"
    ) == [
        (datetime(2023, 12, 31, 23), 21),
        (datetime(2024, 1, 1), 21),
    ]


def test_handles_chargebacks_arriving_before_payments(spark, warehouse, new_inbox):
    payments_inbox = new_inbox()
    chargebacks_inbox = new_inbox()

    def refresh_rates():
        query = jobs.stream_chargeback_alerts(
            spark, payments_inbox, chargebacks_inbox, warehouse.root
        )
        query.awaitTermination()
        return collect_sorted_tuples(
            totals.chargeback_rates_table(warehouse).read().drop("day")
        )

    chargeback = {"chargeback_id": "c", "chargeback_date": "2024-01-01"}
    write_input_file(chargebacks_inbox, make_landing_table("chargebacks", [chargeback]))
    assert refresh_rates() == []
    for expected in [(50, 1, 2.0, True), (100, 1, 1.0, False)]:
        payment = {"transaction_id": 1, "created_at": "2024-01-01"}
        write_input_file(payments_inbox, make_landing_table("payments", [payment] * 50))
        assert refresh_rates() == [expected]


def test_stream_scoring_with_saved_model_matches_batch_job(spark, odd_dir, warehouse):
    stump_settings = TrainingSettings(trees=2, depth=1, min_leaf_rows=1)
    expected_df = signup_model_scoring(
        spark, odd_dir, warehouse.root, settings=stump_settings
    )
    query = jobs.stream_signup_scores(
        spark, f"{odd_dir}/signups*", warehouse.root, use_model=True
    )
    query.awaitTermination()
    columns = ("user_id", "fraud_probability", "decision", "model_version")
    assert collect_sorted_tuples(
        signups.decisions_table(warehouse).read(), *columns
    ) == collect_sorted_tuples(expected_df, *columns)
    assert expected_df.first().model_version.startswith(PRIMARY)


def test_running_json_stream_quarantines_invalid_requests(spark, warehouse, new_inbox):
    # Synthetic requests: one valid, one with a null IP address, and one with truncated JSON.
    valid = {"user_id": 1, "email": "a@b.example", "ip_address": "192.0.2.1"}
    lines = [json.dumps(valid), json.dumps(valid | {"ip_address": None}), '{"user']
    inbox = new_inbox()
    settings = StreamSettings("json", files_per_batch=1, every="1 second")
    for i, line in enumerate(lines):
        (inbox / f"{i}.json").write_text(line)
    query = jobs.stream_signup_scores(spark, inbox, warehouse.root, settings)
    query.processAllAvailable()
    assert query.isActive
    query.stop()

    assert collect_sorted_tuples(
        signups.decisions_table(warehouse).read(), "decision"
    ) == [("approve",)]
    assert collect_sorted_tuples(
        signups.rejections_table(warehouse).read(), "bad_fields"
    ) == [
        (["email", "ip_address", "unreadable_line"],),
        (["ip_address"],),
    ]


def corrupt_files(files):
    """Overwrite files with invalid bytes so that any attempt to read them fails."""
    assert files
    for file in files:
        file.write_bytes(b"damaged for the test")


def test_in_order_version_does_not_scan_history(spark, warehouse, new_inbox):
    inbox = new_inbox()
    for version, role in enumerate("abca"):
        rows = [{"contact_id": 1, "version_id": version, "role": role}]
        write_input_file(inbox, make_landing_table("contact_versions", rows))
        jobs.stream_user_audit(spark, inbox, warehouse.root).awaitTermination()
        corrupt_files(list_data_files(warehouse.path("contact_versions_history")))
    changes = collect_sorted_tuples(
        audit.live_audit_table(warehouse).read(), "old_value", "new_value"
    )
    assert changes == [("a", "b"), ("b", "c"), ("c", "a")]


def test_late_payment_does_not_scan_intervening_partitions(spark, warehouse, new_inbox):
    inbox = new_inbox()
    for timestamps in (
        ["2024-01-01"] * 20 + ["2024-03-01"] * 21,
        ["2024-01-01", "2024-06-01"],
    ):
        rows = [
            {"transaction_id": 1, "user_id": 1, "created_at": ts} for ts in timestamps
        ]
        write_input_file(inbox, make_landing_table("payments", rows))
        jobs.stream_payment_velocity(spark, inbox, warehouse.root).awaitTermination()
        corrupt_files(
            list_data_files(warehouse.path("payment_velocity_weeks/week=2024-02-26"))
        )
    assert (
        collect_sorted_tuples(velocity.alerts_table(warehouse).read(), "txn_count")
        == [(21,)] * 48
    )


def test_each_payment_has_one_outcome_with_out_of_order_input_and_replay(
    spark, odd_dir, warehouse, new_inbox
):
    inbox = new_inbox()
    source_table = pq.read_table(f"{odd_dir}/payments.parquet")
    shuffled_indices = Random(0).sample(range(len(source_table)), len(source_table))
    for batch_index in range(3):
        write_input_file(inbox, source_table.take(shuffled_indices[batch_index::3]))
        jobs.payments_quarantine_load(
            spark, inbox, warehouse.root, odd_dir
        ).awaitTermination()
        if batch_index == 1:
            remove_last_commit(warehouse)
    jobs.payments_quarantine_load(
        spark, inbox, warehouse.root, odd_dir
    ).awaitTermination()

    outcomes = quarantine.payment_outcomes(warehouse).toArrow()
    expected = run_sql(load_sql("riskloom.streaming", "payment_outcomes"), odd_dir)
    assert_same_rows(outcomes.select(expected.column_names), expected)
    assert_same_rows(outcomes.select(source_table.column_names), source_table)


def test_invalid_update_supersedes_accepted_transaction(
    spark, landing, warehouse, new_inbox
):
    inbox = new_inbox()
    data_dir = landing(app_users=[{"user_id": 1}])
    payment = {"transaction_id": 1, "user_id": 1, "amount": "5"}
    for day, status in ((2, "pending"), (3, "refunded"), (1, "completed")):
        row = payment | {"_loaded_at": f"2024-01-0{day}", "status": status}
        write_input_file(inbox, make_landing_table("payments", [row]))
        jobs.payments_quarantine_load(
            spark, inbox, warehouse.root, data_dir
        ).awaitTermination()
    assert collect_sorted_tuples(
        quarantine.payment_outcomes(warehouse), "status", "outcome", "failed_tests"
    ) == [
        ("completed", "superseded", []),
        ("pending", "superseded", []),
        ("refunded", "quarantined", ["invalid_status"]),
    ]


@pytest.fixture
def load_payments(spark, landing, warehouse, new_inbox):
    """Return a function that writes and ingests payments, with valid defaults for unset fields."""
    inbox = new_inbox()
    data_dir = landing(app_users=[{"user_id": 1}])

    def run_load(payments=None):
        if payments is not None:
            rows = [{"user_id": 1, "amount": "5"} | payment for payment in payments]
            write_input_file(inbox, make_landing_table("payments", rows))
        jobs.payments_quarantine_load(
            spark, inbox, warehouse.root, data_dir
        ).awaitTermination()
        return collect_sorted_tuples(
            quarantine.payment_outcomes(warehouse), "transaction_id", "city", "outcome"
        )

    return run_load


def test_only_invalid_and_duplicate_key_payments_are_restaged(
    load_payments, monkeypatch
):
    load_payments([{"transaction_id": key} for key in range(20)])
    row_counts, original_staged = {}, Warehouse.staged

    @contextmanager
    def stage_and_count(warehouse, name, df):
        with original_staged(warehouse, name, df) as staged_df:
            row_counts[name] = staged_df.count()
            yield staged_df

    monkeypatch.setattr(Warehouse, "staged", stage_and_count)
    outcomes = load_payments(
        [{"transaction_id": key} for key in (0, 20, None, *range(20, 40))]
    )
    assert len(outcomes) == 43
    assert [row_counts[name] for name in ("payments", "contenders", "judged")] == [
        23,
        5,
        5,
    ]


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("unopposed", [1, 100])
def test_handles_null_keys_duplicates_ties_and_empty_batches(load_payments, unopposed):
    assert load_payments([]) == []
    unique_rows = [{"transaction_id": 10 + i} for i in range(unopposed)]
    load_payments([{}, {}])
    load_payments([{"transaction_id": key, "city": "B"} for key in (1, 2, 3)])
    tied_rows = [{"transaction_id": 1, "city": "A"}, {"transaction_id": 2, "city": "C"}]
    assert load_payments(
        [*tied_rows, *[{"transaction_id": 3, "city": "B"}] * 30, {}, *unique_rows]
    ) == [
        *[(None, None, "quarantined")] * 3,
        (1, "A", "superseded"),
        (1, "B", "accepted"),
        (2, "B", "superseded"),
        (2, "C", "accepted"),
        (3, "B", "accepted"),
        *[(3, "B", "superseded")] * 30,
        *[(payment["transaction_id"], None, "accepted") for payment in unique_rows],
    ]


@pytest.mark.parametrize("outcome", quarantine.OUTCOMES)
def test_load_is_exactly_once_after_any_table_write_fails(load_payments, outcome):
    load_payments(
        [{"transaction_id": 1, "city": "A"}, {"transaction_id": 2, "amount": None}]
    )
    updates = [
        {"transaction_id": 1, "status": "lost"},
        {"transaction_id": 2, "city": "B"},
    ]
    original_replace = Table.replace_partitions

    def replace_or_fail(table, *args, **kwargs):
        assert not table.path.endswith(outcome), "stopped for the test"
        original_replace(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for"
    ):
        patch.setattr(Table, "replace_partitions", replace_or_fail)
        load_payments([*updates, *({"transaction_id": key} for key in (3, 4, 5))])
    assert load_payments() == [
        (1, None, "quarantined"),
        (1, "A", "superseded"),
        (2, None, "superseded"),
        (2, "B", "accepted"),
        *[(key, None, "accepted") for key in (3, 4, 5)],
    ]
