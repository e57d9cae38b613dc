"""Entry points for signup features, training and scoring."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.clock import DEFAULT_AS_OF, previous_quarter_start
from riskloom.functions.times import timestamp_literal
from riskloom.operators.splitting import split_by_class
from riskloom.operators.trees import NoTrainingRows
from riskloom.plans.signups import drift, features, scoring, training
from riskloom.plans.signups.importance import compute_label_correlations, is_top_feature
from riskloom.plans.signups.requests import validate_requests, with_defaults
from riskloom.plans.signups.velocity import count_recent_signups
from riskloom.plans.signups.watchlists import DEFAULT_WATCHLISTS, Watchlists
from riskloom.session import cached
from riskloom.sources import schemas
from riskloom.sources.files import (
    CORRUPT_RECORD_COLUMN,
    read_csv,
    read_json_lines,
    write_csv,
)
from riskloom.sources.landing import read_table
from riskloom.sources.models import ModelStore
from riskloom.sources.warehouse import Warehouse

ACCEPTED_TABLE = "signup_requests_accepted"
DRIFT_TABLE = "signup_drift"
FEATURES_EXPORT = "exports/signup_features"
IMPORTANCES_EXPORT = "exports/signup_feature_importances"

_log = logging.getLogger(__name__)


def signup_request_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write accepted and rejected requests to separate tables and return the validation errors."""
    accepted, rejected = validate_requests(_read_signups(spark, data_dir))
    tables = {ACCEPTED_TABLE: accepted, scoring.REJECTED_TABLE: rejected}
    published = Warehouse.open(spark, warehouse_dir).publish_all(tables)
    return published[scoring.REJECTED_TABLE].select(
        "user_id", "bad_fields", "error_count"
    )


def signup_email_features(
    spark: SparkSession, data_dir: str, lists: Watchlists = DEFAULT_WATCHLISTS
) -> DataFrame:
    """Return the email address features for each signup."""
    features_df = features.email_features(_read_signups(spark, data_dir), lists)
    return features_df.select("user_id", *features.EMAIL_FEATURES)


def signup_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session behavior features for each signup."""
    features_df = features.behavior_features(
        with_defaults(_read_signups(spark, data_dir))
    )
    return features_df.select("user_id", *features.BEHAVIOR_FEATURES)


def signup_context_features(
    spark: SparkSession, data_dir: str, lists: Watchlists = DEFAULT_WATCHLISTS
) -> DataFrame:
    """Return the device, time, geo and reported velocity features for each signup."""
    features_df = features.context_features(
        with_defaults(_read_signups(spark, data_dir)), lists
    )
    return features_df.select("user_id", *features.CONTEXT_FEATURES)


def signup_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count other signups from each signup's IP address and device in the trailing 24 hours."""
    return count_recent_signups(_read_signups(spark, data_dir))


def signup_risk_flags(
    spark: SparkSession, data_dir: str, lists: Watchlists = DEFAULT_WATCHLISTS
) -> DataFrame:
    """Return the risk flags and component risk scores for all signups, including invalid ones."""
    return with_defaults(_read_signups(spark, data_dir)).select(
        "user_id", *scoring.explanation_columns(lists)
    )


def signup_features_export(
    spark: SparkSession,
    signups_csv: str,
    warehouse_dir: str | None = None,
    lists: Watchlists = DEFAULT_WATCHLISTS,
) -> DataFrame:
    """Read signups from CSV, export their features and labels to CSV, and return the export."""
    # Each CSV file is read by a single task, so rebalance before the expensive feature computation.
    signups = read_csv(spark, signups_csv, schemas.SIGNUPS).hint("rebalance")
    features_df = features.signup_features(signups, lists)
    export_df = features_df.select("user_id", *features.MODEL_FEATURES, "is_fraud")
    path = Warehouse.open(spark, warehouse_dir).path(FEATURES_EXPORT)
    write_csv(export_df, path)
    return read_csv(spark, path, export_df.schema)


def feature_label_correlation(
    spark: SparkSession, data_dir: str, lists: Watchlists = DEFAULT_WATCHLISTS
) -> DataFrame:
    """Return each feature's correlation with the fraud label."""
    features_df = features.signup_features(_read_signups(spark, data_dir), lists)
    return compute_label_correlations(features_df, features.MODEL_FEATURES, "is_fraud")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return the split assignment and class weight for each labelled signup."""
    split = split_by_class(
        _read_signups(spark, data_dir), "user_id", "is_fraud", seed=seed
    )
    return split.rows.select("user_id", "is_fraud", "split", "class_weight")


def signup_model_training(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: training.TrainingSettings = training.DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save the primary and challenger models, and compare them on the test set."""
    store = ModelStore(Warehouse.open(spark, warehouse_dir))
    return training.train_and_save(
        _read_signups(spark, data_dir), store, settings=settings
    )


def model_feature_importance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: training.TrainingSettings = training.DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the primary model and export its feature importances."""
    models, _ = training.fit_models(
        _read_signups(spark, data_dir), [training.PRIMARY], settings
    )
    importances = (
        models[training.PRIMARY]
        .importances(spark)
        .select("*", is_top_feature(F.col("position")))
    )
    write_csv(
        importances, Warehouse.open(spark, warehouse_dir).path(IMPORTANCES_EXPORT)
    )
    return importances


def signup_model_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    retrain: bool = True,
    cutoff: date | None = None,
    settings: training.TrainingSettings = training.DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every valid signup with the latest saved model, and store the decisions.

    If ``retrain`` is true, first train and save a primary model on the signups before ``cutoff``,
    which defaults to the start of the last complete quarter.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    signups = _read_signups(spark, data_dir)
    if retrain:
        is_before_cutoff = F.col("signup_timestamp") < timestamp_literal(
            cutoff or previous_quarter_start(as_of)
        )
        try:
            store = ModelStore(warehouse)
            training.train_and_save(
                signups.filter(is_before_cutoff), store, [training.PRIMARY], settings
            )
        except NoTrainingRows:
            _log.warning(
                "No labelled signups before the cutoff; scoring without a new model."
            )
    scorer = scoring.choose_scorer(warehouse, settings.lists)
    return scoring.score_and_store(signups, scorer, warehouse, as_of)


def signup_rule_scoring(
    spark: SparkSession,
    requests_json: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lists: Watchlists = DEFAULT_WATCHLISTS,
) -> DataFrame:
    """Score JSON Lines requests with the rule-based scorer, and store the decisions."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    scorer = scoring.choose_scorer(warehouse, lists, use_model=False)
    raw_requests = read_json_lines(
        spark, requests_json, f"{schemas.SIGNUPS}, {CORRUPT_RECORD_COLUMN} string"
    )
    # Cache to parse each line once and in full, so both output tables agree on corrupt records.
    with cached(raw_requests) as requests:
        return scoring.score_and_store(requests, scorer, warehouse, as_of)


def signup_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    baseline_end: date | None = None,
    drift_limit: float = 0.2,
    lists: Watchlists = DEFAULT_WATCHLISTS,
) -> DataFrame:
    """Compute and store the drift of each feature and the rule score for each complete month.

    The baseline is the model's training data: by default, signups before the last complete quarter.
    """
    baseline_end = baseline_end or previous_quarter_start(as_of)
    counts = drift.signal_counts(
        _read_signups(spark, data_dir), baseline_end, as_of.date(), lists
    )
    warehouse = Warehouse.open(spark, warehouse_dir)
    with warehouse.staged("signal_counts", counts) as staged_counts:
        return warehouse.publish(
            DRIFT_TABLE, drift.compute_monthly_psi(staged_counts, drift_limit)
        )


def _read_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signups")
