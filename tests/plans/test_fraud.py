from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.operators.classification import classifier_metrics
from riskloom.plans.fraud import jobs, marts, payment_model
from riskloom.plans.fraud.facts import USER_DETAIL_ALIASES
from riskloom.plans.fraud.users import SPENDING_DETAIL_COLUMNS
from riskloom.plans.fraud.velocity import VelocityLimits
from riskloom.sources.models import ModelStore
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import collect_as_dict, collect_sorted_tuples

NIGHT = datetime(2024, 6, 1, 5)
STORED_DETAILS = {
    "dim_users": SPENDING_DETAIL_COLUMNS,
    "fct_transactions": (*USER_DETAIL_ALIASES.values(), "yyyymm"),
    "fct_fraud_events": ("yyyymm",),
}


def make_single_user_payments(*payments):
    return [
        {
            "transaction_id": txn_id,
            "user_id": 1,
            "created_at": created_at,
            "amount": amount,
        }
        for txn_id, (created_at, amount) in enumerate(payments, 1)
    ]


def test_window_bounds_are_inclusive_at_microsecond_precision(spark, landing):
    hour_later = NIGHT + timedelta(hours=1)
    payments = make_single_user_payments(
        (NIGHT, None),
        (hour_later, "5"),
        (hour_later + timedelta(microseconds=1), "7"),
        (None, "9"),
    )
    features_df = jobs.txn_velocity_features(spark, landing(payments=payments))
    assert collect_sorted_tuples(
        features_df, "transaction_id", "txn_count_1h", "amount_sum_24h"
    ) == [
        (1, 1, None),
        (2, 2, 5),
        (3, 2, 12),
        (4, 1, 9),
    ]


@pytest.mark.parametrize(("last", "is_unusual"), [("1.12", False), ("1.13", True)])
def test_amount_is_unusual_only_above_four_times_mean(spark, landing, last, is_unusual):
    payments = make_single_user_payments(*[(NIGHT, "0.07")] * 4, (NIGHT, last))
    features_df = jobs.txn_velocity_features(spark, landing(payments=payments))
    assert (
        collect_as_dict(features_df, "amount", "unusual_amount")[Decimal(last)]
        is is_unusual
    )


def test_weak_signals_raise_risk_score_but_not_tier(spark, landing):
    data_dir = landing(
        payments=make_single_user_payments((NIGHT, "1"), (NIGHT, "1")),
        app_users=[{"user_id": 1}],
        devices=[{"device_id": 1, "user_id": 1, "is_emulator": True}],
    )
    facts_df = jobs.fct_transactions(spark, data_dir, limits=VelocityLimits(per_day=1))
    assert (
        collect_sorted_tuples(facts_df, "transaction_risk_score", "risk_tier")
        == [(20 + 10 + 5, "low")] * 2
    )


def test_label_join_fans_out_unless_latest_label_only(spark, landing):
    labels = [
        {"transaction_id": 1, "fraud_type": fraud_type, "detected_at": detected_at}
        for fraud_type, detected_at in [
            ("early", "2024-06-02"),
            ("late", "2024-06-03"),
            ("undated", None),
        ]
    ]
    data_dir = landing(
        payments=make_single_user_payments((NIGHT, "1")), fraud_labels=labels
    )
    assert jobs.fct_transactions(spark, data_dir).count() == 3
    latest_df = jobs.fct_transactions(spark, data_dir, latest_label_only=True)
    assert collect_sorted_tuples(latest_df, "fraud_type") == [("late",)]


def test_account_is_new_if_under_seven_days_old_at_as_of_time(spark, landing):
    users = [
        {"user_id": 1, "created_at": "2025-01-03 23:59"},
        {"user_id": 2, "created_at": "2025-01-04 00:00"},
    ]
    users_df = jobs.dim_users(spark, landing(app_users=users), datetime(2025, 1, 10))
    assert collect_sorted_tuples(users_df, "account_age_days", "risk_score") == [
        (6, 15),
        (7, 0),
    ]


def test_users_and_devices_with_long_fraud_free_history_are_trusted(spark, landing):
    payments = [{"transaction_id": 1, "user_id": 1, "device_id": 1}] * 101
    payments += [{"transaction_id": 2, "user_id": 2, "device_id": 2}] * 10
    data_dir = landing(
        payments=payments,
        app_users=[{"user_id": 1}, {"user_id": 2}],
        devices=[{"device_id": 1}, {"device_id": 2}],
    )
    segments = collect_as_dict(
        jobs.dim_users(spark, data_dir), "user_id", "user_segment"
    )
    tiers = collect_as_dict(
        jobs.dim_devices(spark, data_dir), "device_id", "trust_tier"
    )
    assert (segments, tiers) == (
        {1: "trusted", 2: "standard"},
        {1: "trusted", 2: "unknown"},
    )


def test_rebuild_overwrites_marts_and_records_violations(
    spark, landing, odd_dir, warehouse
):
    initial_dir = landing(payments=[{"transaction_id": -5, "user_id": -9}] * 2)
    jobs.fraud_marts_build(spark, initial_dir, warehouse.root)
    assert collect_sorted_tuples(warehouse.table(marts.VIOLATIONS_TABLE).read()) == [
        ("fct_transactions", "transaction_id", "unique", "-5", 2),
        ("fct_transactions", "user_id", "relationships", "-9", 2),
    ]

    jobs.fraud_marts_build(spark, odd_dir, warehouse.root)
    for mart in marts.MART_KEYS:
        stored_df = warehouse.existing_table(mart).read()
        detail_columns = STORED_DETAILS.get(mart, ())
        assert set(detail_columns) < set(stored_df.columns)
        assert_matches_sql(
            stored_df.drop(*detail_columns), load_sql(jobs.__package__, mart), odd_dir
        )


def test_detailed_marts_include_user_history(spark, landing):
    data_dir = landing(
        app_users=[{"user_id": 1, "created_at": "2024-06-21"}],
        payments=make_single_user_payments((NIGHT, "10"), (NIGHT, "30")),
        fraud_labels=[{"user_id": 1}],
    )
    users_df = jobs.dim_users(spark, data_dir, detailed=True)
    assert collect_sorted_tuples(users_df, *SPENDING_DETAIL_COLUMNS) == [
        (0, 20.0, 0, 0)
    ]
    transactions_df = jobs.fct_transactions(spark, data_dir, detailed=True)
    assert (
        collect_sorted_tuples(transactions_df, *USER_DETAIL_ALIASES.values())
        == [(10, 2, 1)] * 2
    )


def test_payment_model_meets_out_of_time_auc_threshold_and_is_saved(
    spark, large_sample_dir, warehouse
):
    scored_df = jobs.payment_fraud_model(spark, large_sample_dir, warehouse.root)
    metrics = classifier_metrics(
        scored_df.toDF("transaction_id", "label", "score"), []
    ).first()
    assert metrics.roc_auc >= 0.75
    store = ModelStore(warehouse)
    assert "count_24h" in store.load(store.newest(payment_model.MODEL_NAME)).features


def test_labels_detected_after_cutoff_do_not_leak_into_predictions(spark, landing):
    tables = generate_edge_case_tables(seed=2)
    cutoff = date(2024, 4, 1)
    training_payments = [
        {"transaction_id": -i, "amount": str(i), "created_at": datetime(2024, 1, 1)}
        for i in range(600)
    ]

    def train_and_score(*detections):
        labels = [
            {"transaction_id": txn_id, "detected_at": detected_at}
            for txn_ids, detected_at in detections
            for txn_id in txn_ids
        ]
        data_dir = landing(
            payments=tables["payments"] + training_payments,
            devices=tables["devices"],
            fraud_labels=labels,
        )
        scored_df = jobs.payment_fraud_model(spark, data_dir, cutoff=cutoff)
        assert (
            scored_df.filter(F.col("fraud_probability").between(0, 1)).count()
            == scored_df.count()
        )
        return collect_as_dict(scored_df, "transaction_id", "fraud_probability")

    pre_cutoff_labels = (range(-100, 0), "2024-03-31 23:59")
    baseline_scores = train_and_score(pre_cutoff_labels)
    assert len(set(baseline_scores.values())) > 1
    assert (
        train_and_score(pre_cutoff_labels, (range(-400, 100), "2024-04-01 00:00"))
        == baseline_scores
    )
