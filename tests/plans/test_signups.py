"""Tests for the signup jobs. All signups, addresses and malformed records are synthetic."""

import csv
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.operators.classification import classifier_metrics
from riskloom.plans.signups import jobs, scoring
from riskloom.plans.signups.features import MODEL_FEATURES
from riskloom.plans.signups.training import (
    CHALLENGER,
    PRIMARY,
    TrainingSettings,
    fit_models,
)
from riskloom.plans.signups.watchlists import Watchlists
from riskloom.sources.files import CORRUPT_RECORD_COLUMN, append_json_lines
from riskloom.sources.landing import read_table
from riskloom.sources.models import ModelStore
from riskloom.sources.warehouse import Warehouse
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.support import (
    collect_as_dict,
    list_data_files,
    export_csv,
    collect_sorted_tuples,
)

# Each level of each tree triggers a Spark job, so most tests train only a few trees.
FEW_TREES_SETTINGS = TrainingSettings(trees=12)
SHALLOW_TREES_SETTINGS = TrainingSettings(trees=2, depth=2)

VALID_SIGNUP = {
    "signup_timestamp": "2024-01-01T00:00",
    "email": "a@b.example",
    "ip_address": "192.0.2.1",
}


@pytest.fixture(scope="module")
def trained(spark, large_sample_dir, tmp_path_factory):
    warehouse = Warehouse.open(spark, tmp_path_factory.mktemp("trained"))
    metrics_df = jobs.signup_model_training(
        spark, large_sample_dir, warehouse.root, FEW_TREES_SETTINGS
    )
    return ModelStore(warehouse), {row.model_name: row for row in metrics_df.collect()}


@pytest.fixture
def vpn_fraud_dir(landing):
    """Write 1,000 signups (640 for training), labelling only the VPN signups as fraud."""
    flags = [dict.fromkeys(("is_vpn", "is_fraud"), i % 4 == 0) for i in range(1000)]
    return landing(
        signups=[VALID_SIGNUP | row | {"user_id": i} for i, row in enumerate(flags)]
    )


def test_features_are_unchanged_by_csv_round_trip(spark, any_dir):
    exported_df = jobs.signup_features_export(
        spark, export_csv(spark, any_dir, "signups")
    )
    assert len(MODEL_FEATURES) == 41
    assert_matches_sql(
        exported_df, load_sql(jobs.__package__, "signup_model_features"), any_dir
    )


def test_rule_scores_for_json_requests_match_sql(spark, any_dir, tmp_path):
    path = str(tmp_path / "requests")
    append_json_lines(read_table(spark, any_dir, "signups"), path)
    scores_df = jobs.signup_rule_scoring(spark, path)
    assert_matches_sql(
        scores_df, load_sql(jobs.__package__, "signup_rule_scores"), any_dir
    )


def test_corrupt_records_are_quarantined_and_valid_records_are_scored(
    spark, tmp_path, warehouse
):
    risk_signals = {
        "email": "a@voidpost.example",
        "form_fill_time_seconds": 9,
        "typing_speed_cpm": 601,
    }
    wrong_type_line = json.dumps(VALID_SIGNUP | {"user_id": 2, "pages_viewed": "many"})
    path = tmp_path / "requests.json"
    as_of = datetime(2025, 2, 3, 4)
    path.write_text(
        "\n".join(
            [
                json.dumps(VALID_SIGNUP | risk_signals | {"user_id": 1}),
                wrong_type_line,
                '{"user',
            ]
        )
    )

    jobs.signup_rule_scoring(spark, str(path), warehouse.root, as_of)
    scores_df = warehouse.table(scoring.SCORES_TABLE).read()
    assert collect_sorted_tuples(
        scores_df, "fraud_probability", "decision", "scored_at"
    ) == [(0.8, "block", as_of)]
    rejected_df = warehouse.table(scoring.REJECTED_TABLE).read()
    assert collect_sorted_tuples(rejected_df, CORRUPT_RECORD_COLUMN) == [
        (wrong_type_line,),
        ('{"user',),
    ]


def test_validation_fills_defaults_and_reports_rejection_reasons(
    spark, landing, warehouse
):
    signups = [
        VALID_SIGNUP | {"user_id": 1},
        VALID_SIGNUP | {"user_id": 2, "email": None, "bio_length": -1},
    ]
    rejected_df = jobs.signup_request_validation(
        spark, landing(signups=signups), warehouse.root
    )
    assert collect_sorted_tuples(rejected_df) == [(2, ["bio_length", "email"], 2)]
    accepted_df = warehouse.table(jobs.ACCEPTED_TABLE).read()
    assert collect_sorted_tuples(
        accepted_df, "user_id", "typing_speed_cpm", "ip_country"
    ) == [(1, 200, "US")]


def test_risk_flags_accept_custom_watchlists(spark, landing):
    data_dir = landing(signups=[VALID_SIGNUP | {"user_id": 1, "user_agent": "browser"}])
    flags_df = jobs.signup_risk_flags(
        spark, data_dir, Watchlists(disposable_domains=("b.example",))
    )
    assert collect_sorted_tuples(flags_df, "risk_flags") == [(["disposable_email"],)]


def test_each_labelled_signup_is_assigned_to_one_split(spark, odd_dir):
    labelled_df = read_table(spark, odd_dir, "signups").dropna(subset="is_fraud")
    split_df = jobs.stratified_split(spark, odd_dir)
    assert collect_sorted_tuples(
        split_df, "user_id", "is_fraud"
    ) == collect_sorted_tuples(labelled_df, "user_id", "is_fraud")
    assert set(collect_as_dict(split_df, "user_id", "split").values()) == {
        "train",
        "validation",
        "test",
    }


def test_primary_model_defaults_to_200_boosted_trees(spark):
    estimator = TrainingSettings().learner(PRIMARY)
    assert (estimator.getMaxIter(), estimator.getMaxDepth()) == (200, 6)
    assert (estimator.getStepSize(), estimator.getSubsamplingRate()) == (0.1, 0.8)


def test_both_models_meet_holdout_auc_threshold_and_best_is_recommended(trained):
    _, metrics_by_model = trained
    worse, better = sorted(metrics_by_model.values(), key=lambda row: row.roc_auc)
    assert worse.roc_auc >= 0.9
    assert (worse.recommended, better.recommended) == (False, True)
    assert worse.fraud_samples == better.true_positives + better.false_negatives


@pytest.mark.parametrize("name", [PRIMARY, CHALLENGER])
def test_model_is_saved_with_features_metrics_and_importances(trained, name):
    store, metrics_by_model = trained
    version = store.newest(name)
    assert store.load(version).features == list(MODEL_FEATURES)
    (metrics_file,) = list_data_files(store.path(version, "metrics"))
    saved_metrics = {
        record["split"]: record
        for record in map(json.loads, metrics_file.read_text().splitlines())
    }
    assert saved_metrics["test"]["roc_auc"] == metrics_by_model[name].roc_auc
    (importances_file,) = list_data_files(store.path(version, "importances"))
    importances = [
        float(row["importance"])
        for row in csv.DictReader(importances_file.read_text().split())
    ]
    assert (len(importances), sum(importances)) == (41, pytest.approx(1))
    assert importances == sorted(importances, reverse=True)


def test_holdout_rows_do_not_leak_into_training(spark, sample_dir):
    signups_df = read_table(spark, sample_dir, "signups")
    models, split = fit_models(signups_df, [PRIMARY], SHALLOW_TREES_SETTINGS)
    is_training = F.col("user_id").isin(
        [row.user_id for row in split.part("train").collect()]
    )
    masked_columns = {
        name: F.when(is_training, F.col(name))
        for name in signups_df.drop("user_id", "signup_timestamp", "is_fraud").columns
    }
    retrained_models, _ = fit_models(
        signups_df.withColumns(masked_columns), [PRIMARY], SHALLOW_TREES_SETTINGS
    )
    assert collect_sorted_tuples(
        retrained_models[PRIMARY].importances(spark)
    ) == collect_sorted_tuples(models[PRIMARY].importances(spark))


def test_training_handles_edge_case_signups(spark, odd_dir, warehouse):
    ranked_df = jobs.model_feature_importance(
        spark, odd_dir, warehouse.root, SHALLOW_TREES_SETTINGS
    )
    assert collect_sorted_tuples(ranked_df, "position", "in_top_15") == [
        (rank, rank <= 15) for rank in range(1, 42)
    ]
    (export_file,) = list_data_files(warehouse.path(jobs.IMPORTANCES_EXPORT))
    exported_features = [
        row["feature"] for row in csv.DictReader(export_file.read_text().split())
    ]
    assert exported_features == [
        feature
        for _, feature in collect_sorted_tuples(ranked_df, "position", "feature")
    ]


def test_challenger_is_recommended_when_auc_is_undefined(spark, landing):
    signups = [VALID_SIGNUP | {"user_id": i, "is_fraud": i == 0} for i in range(10)]
    metrics_df = jobs.signup_model_training(
        spark, landing(signups=signups), settings=SHALLOW_TREES_SETTINGS
    )
    assert collect_sorted_tuples(
        metrics_df, "model_name", "total_samples", "roc_auc", "recommended"
    ) == [
        (CHALLENGER, 2, None, True),
        (PRIMARY, 2, None, False),
    ]


def test_full_size_model_meets_out_of_time_auc_threshold(spark, large_sample_dir):
    scores_df = jobs.signup_model_scoring(spark, large_sample_dir)
    holdout_df = read_table(spark, large_sample_dir, "signups").filter(
        "signup_timestamp >= '2024-04-01'"
    )
    predictions_df = scores_df.join(holdout_df, "user_id").select(
        "fraud_probability", "is_fraud"
    )
    assert (
        classifier_metrics(predictions_df.toDF("score", "label"), []).first().roc_auc
        >= 0.9
    )
    assert set(collect_sorted_tuples(scores_df, "risk_level", "decision")) == {
        ("low", "approve"),
        ("medium", "approve"),
        ("high", "review"),
        ("critical", "block"),
    }


def test_scoring_uses_saved_primary_model_or_falls_back_to_rules(
    spark, odd_dir, trained
):
    store, _ = trained
    model_scores_df = jobs.signup_model_scoring(
        spark, odd_dir, store.warehouse.root, retrain=False
    )
    rule_scores_df = jobs.signup_model_scoring(spark, odd_dir, retrain=False)
    assert_matches_sql(
        rule_scores_df, load_sql(jobs.__package__, "signup_rule_scores"), odd_dir
    )
    assert collect_sorted_tuples(model_scores_df, "user_id") == collect_sorted_tuples(
        rule_scores_df, "user_id"
    )
    assert set(collect_sorted_tuples(model_scores_df, "model_version")) == {
        (store.newest(PRIMARY),)
    }
