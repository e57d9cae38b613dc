"""Entry points for the fraud marts, their monitoring and the payment model."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.clock import DEFAULT_AS_OF, previous_quarter_start
from riskloom.functions.times import timestamp_literal
from riskloom.operators.classification import classifier_metrics, precision_recall_curve
from riskloom.operators.constraints import find_violations, summarize_violations
from riskloom.operators.trees import DEFAULT_BUDGET, FitBudget
from riskloom.plans.fraud import monitoring, payment_model
from riskloom.plans.fraud.devices import build_device_dimension
from riskloom.plans.fraud.facts import (
    build_fraud_event_facts,
    score_payments,
    build_transaction_facts,
)
from riskloom.plans.fraud.marts import build_marts, validate_marts
from riskloom.plans.fraud.rings import detect_device_rings
from riskloom.plans.fraud.staging import STAGING_CONSTRAINTS, FraudSources
from riskloom.plans.fraud.users import build_user_dimension, compute_user_signals
from riskloom.plans.fraud.velocity import (
    DEFAULT_LIMITS,
    PAYMENT_COLUMNS,
    VelocityLimits,
    add_velocity_features,
)
from riskloom.sources.folders import materialize, scratch_folder
from riskloom.sources.landing import read_table
from riskloom.sources.models import ModelStore
from riskloom.sources.warehouse import Warehouse


def fraud_marts_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild and validate the four fraud marts, returning one summary row per mart."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    marts = build_marts(FraudSources.read(spark, data_dir), warehouse, as_of.date())
    return validate_marts(marts, warehouse)


def fraud_staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key and accepted-value constraints on the staged sources."""
    tables = FraudSources.read(spark, data_dir).by_name()
    return summarize_violations(
        find_violations(tables, STAGING_CONSTRAINTS), STAGING_CONSTRAINTS
    )


def txn_velocity_features(
    spark: SparkSession, data_dir: str, limits: VelocityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return payments with per-user 1-hour and 24-hour velocity features and anomaly flags."""
    payments = FraudSources.read(spark, data_dir).payments
    return add_velocity_features(payments.select(*PAYMENT_COLUMNS), limits)


def user_risk_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute payment, fraud and device totals per user."""
    return compute_user_signals(FraudSources.read(spark, data_dir), as_of.date())


def dim_users(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    detailed: bool = False,
) -> DataFrame:
    """Build the user dimension with profile attributes, risk score, tier and segment."""
    return build_user_dimension(
        FraudSources.read(spark, data_dir), as_of.date(), detailed
    )


def dim_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension with usage metrics, confirmed fraud counts and trust scores."""
    return build_device_dimension(FraudSources.read(spark, data_dir))


def fct_transactions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    limits: VelocityLimits = DEFAULT_LIMITS,
    latest_label_only: bool = False,
    detailed: bool = False,
) -> DataFrame:
    """Build the transaction fact table with velocity features, fraud labels and risk scores."""
    sources = FraudSources.read(spark, data_dir)
    users = build_user_dimension(sources, as_of.date())
    return build_transaction_facts(sources, users, limits, latest_label_only, detailed)


def fct_fraud_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud event fact table with payment and user attributes and detection latency."""
    return build_fraud_event_facts(FraudSources.read(spark, data_dir))


def fraud_monitoring_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fraud, chargeback and automatic detection rates."""
    sources = FraudSources.read(spark, data_dir)
    chargebacks = read_table(spark, data_dir, "chargebacks")
    return monitoring.compute_daily_fraud_rates(
        sources.payments, sources.labels, chargebacks
    )


def risk_tier_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    limits: VelocityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Backtest blocking at each risk tier, to evaluate velocity limits before rollout."""
    sources = FraudSources.read(spark, data_dir)
    scored = score_payments(
        sources.payments, build_user_dimension(sources, as_of.date()), limits
    )
    return monitoring.backtest_risk_tiers(scored, sources.labels)


def detection_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile and maximum detection latency in hours per fraud source."""
    sources = FraudSources.read(spark, data_dir)
    return monitoring.compute_detection_latency(sources.labels, sources.payments)


def detector_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector's confidence scores against manual review outcomes."""
    scores = monitoring.get_reviewed_scores(FraudSources.read(spark, data_dir).labels)
    return classifier_metrics(scores.dropna(subset="fraud_source"), ["fraud_source"])


def detector_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every confidence threshold, across all detectors."""
    scores = monitoring.get_reviewed_scores(FraudSources.read(spark, data_dir).labels)
    return precision_recall_curve(scores)


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of users connected through shared devices."""
    sources = FraudSources.read(spark, data_dir)
    return detect_device_rings(sources.payments, sources.labels)


def payment_fraud_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    cutoff: date | None = None,
    budget: FitBudget = DEFAULT_BUDGET,
) -> DataFrame:
    """Train and save a model on data available at the cutoff, then score payments from then on.

    The cutoff defaults to the start of the last complete quarter.
    """
    cutoff = cutoff or previous_quarter_start(as_of)
    sources = FraudSources.read(spark, data_dir)
    with scratch_folder(spark, "payment-model") as scratch_dir:
        examples = payment_model.build_payment_examples(
            sources.payments, sources.devices, sources.labels, scratch_dir
        )
        model = payment_model.train_payment_model(examples, cutoff, budget=budget)
        ModelStore(Warehouse.open(spark, warehouse_dir)).save(
            payment_model.MODEL_NAME, model
        )
        holdout = examples.filter(F.col("created_at") >= timestamp_literal(cutoff))
        scored = model.score(holdout, "fraud_probability")
        return materialize(
            scored.select("transaction_id", "is_fraud", "fraud_probability")
        )
