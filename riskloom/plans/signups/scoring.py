"""Scoring of accepted requests: fraud probability, decision and explanation."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import all_matches, first_match, indicator, translate
from riskloom.functions.text import contains_any
from riskloom.functions.times import timestamp_literal
from riskloom.operators.trees import TreeModel
from riskloom.plans.signups.features import signup_features
from riskloom.plans.signups.requests import validate_requests
from riskloom.plans.signups.signals import reported_signup_counts, risk_flags
from riskloom.plans.signups.training import CHALLENGER, PRIMARY
from riskloom.plans.signups.watchlists import DEFAULT_WATCHLISTS, Watchlists
from riskloom.session import CODEGEN_METHOD_LIMIT_SETTINGS, session_settings
from riskloom.sources.models import ModelStore
from riskloom.sources.warehouse import Warehouse

# Maps accepted requests to their decisions and explanations.
Scorer = Callable[[DataFrame], DataFrame]

SCORES_TABLE = "signup_scores"
REJECTED_TABLE = "signup_requests_rejected"

# Model version reported for rule-based scoring.
RULES_VERSION = "mock"

# Percentage points each flag adds to the rule score. Integers keep sums exact at the thresholds.
RULE_POINTS = {
    "disposable_email": 30,
    "suspicious_form_speed": 20,
    "inhuman_typing_speed": 20,
    "high_ip_velocity": 20,
    "vpn_detected": 15,
    "high_device_velocity": 15,
    "country_mismatch": 15,
    "very_short_session": 10,
    "empty_user_agent": 10,
}

# Minimum probability for each risk level above ``low``. Levels not in ``DECISIONS`` are approved.
RISK_LEVELS = {"critical": 0.8, "high": 0.5, "medium": 0.2}
DECISIONS = {"critical": "block", "high": "review"}

DECISION_COLUMNS = (
    "user_id",
    "fraud_probability",
    "risk_score",
    "risk_level",
    "decision",
    "model_version",
)


def explanation_columns(lists: Watchlists = DEFAULT_WATCHLISTS) -> list[Column]:
    """Return the risk flags and five component risk scores. Defaults must already be applied."""
    flags = risk_flags(lists)
    indicators = {name: indicator(flag) for name, flag in flags.items()}
    ip_signups, device_signups = (
        count.cast("bigint") for count in reported_signup_counts()
    )
    component_points = {
        "email_risk": 8 * indicator(contains_any("email", lists.disposable_names)),
        "behavior_risk": 3 * indicators["suspicious_form_speed"]
        + 4 * indicators["inhuman_typing_speed"],
        "device_risk": 3 * indicators["vpn_detected"],
        "geo_risk": 4 * indicators["country_mismatch"],
        "velocity_risk": F.least(2 * ip_signups + 3 * device_signups, F.lit(10)),
    }
    component_scores = [
        (points / 10).alias(name) for name, points in component_points.items()
    ]
    return [all_matches(flags).alias("risk_flags"), *component_scores]


def rule_probability(lists: Watchlists = DEFAULT_WATCHLISTS) -> Column:
    """Return an accepted request's total ``RULE_POINTS`` as a probability, capped at 1."""
    flags = risk_flags(lists) | {"empty_user_agent": F.col("user_agent") == ""}
    total_points = sum(
        indicator(flags[name]) * points for name, points in RULE_POINTS.items()
    )
    return F.least(total_points, F.lit(100)) / 100


def score_by_rules(
    accepted: DataFrame, lists: Watchlists = DEFAULT_WATCHLISTS
) -> DataFrame:
    """Score requests with the fixed rules. Stateless, so it also supports streaming DataFrames."""
    scored = _with_explanations(accepted, lists).withColumn(
        "_chance", rule_probability(lists)
    )
    return _assign_decisions(scored, RULES_VERSION)


def score_by_model(
    accepted: DataFrame,
    model: TreeModel,
    version: str,
    lists: Watchlists = DEFAULT_WATCHLISTS,
) -> DataFrame:
    features = signup_features(_with_explanations(accepted, lists), lists)
    inputs = features.select("user_id", "_reasons", *model.features)
    return _assign_decisions(model.score(inputs, "_chance"), version)


def choose_scorer(
    warehouse: Warehouse, lists: Watchlists = DEFAULT_WATCHLISTS, use_model: bool = True
) -> Scorer:
    """Select the latest saved primary model, falling back to the latest challenger, then rules."""
    store = ModelStore(warehouse)
    if use_model and (version := store.newest(PRIMARY, CHALLENGER)):
        return partial(
            score_by_model, model=store.load(version), version=version, lists=lists
        )
    return partial(score_by_rules, lists=lists)


def score_and_store(
    requests: DataFrame, scorer: Scorer, warehouse: Warehouse, scored_at: datetime
) -> DataFrame:
    """Score requests, overwrite the scores and rejected tables, and return the stored decisions."""
    accepted, rejected = validate_requests(requests.drop("is_fraud"))
    scores = scorer(accepted).withColumn("scored_at", timestamp_literal(scored_at))
    with session_settings(requests.sparkSession, CODEGEN_METHOD_LIMIT_SETTINGS):
        published = warehouse.publish_all(
            {SCORES_TABLE: scores, REJECTED_TABLE: rejected}
        )
    return published[SCORES_TABLE].select(*DECISION_COLUMNS)


def _with_explanations(accepted: DataFrame, lists: Watchlists) -> DataFrame:
    return accepted.withColumn("_reasons", F.struct(*explanation_columns(lists)))


def _assign_decisions(scored: DataFrame, version: str) -> DataFrame:
    probability = F.col("_chance")
    risk_level = first_match(
        {name: probability >= threshold for name, threshold in RISK_LEVELS.items()},
        "low",
    )
    basis_points = F.rint(probability * 10_000)
    return scored.select(
        "user_id",
        (basis_points / 10_000).alias("fraud_probability"),
        (basis_points / 100).alias("risk_score"),
        risk_level.alias("risk_level"),
        translate(risk_level, DECISIONS, "approve").alias("decision"),
        F.lit(version).alias("model_version"),
        "_reasons.*",
    )
