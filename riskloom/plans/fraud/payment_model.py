"""Payment fraud classifier, trained on historical fraud labels to score later payments."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import ratio, to_cents
from riskloom.functions.rules import holds, indicator
from riskloom.functions.times import DAY, HOUR, calendar_days, day_of, timestamp_literal
from riskloom.operators.joins import lookup_join
from riskloom.operators.shaping import top_n_per_group
from riskloom.operators.trees import DEFAULT_BUDGET, FitBudget, TreeModel, fit_trees
from riskloom.operators.windows import Total, with_trailing_totals
from riskloom.plans.chargebacks.staging import country_risk_level
from riskloom.sources.folders import materialize, scratch_folder

MODEL_NAME = "payment_fraud"

_PAYMENT_INPUTS = (
    "created_at",
    "user_id",
    "device_id",
    "amount",
    "transaction_type",
    "payment_method",
    "country_code",
    "is_successful",
    "is_3ds",
    "is_recurring",
)
_NON_FEATURE_COLUMNS = ("transaction_id", "created_at", "is_fraud", "first_detected_at")


def build_payment_examples(
    payments: DataFrame,
    devices: DataFrame,
    labels: DataFrame,
    parent_dir: str | None = None,
) -> DataFrame:
    """Build one row of features and a fraud label per transaction, using its earliest record.

    Records with a null ``created_at`` are dropped. To avoid leakage, features use neither future
    data nor labels. The result is materialized under ``parent_dir`` because training and scoring
    read it several times.
    """
    dated_payments = payments.select("transaction_id", *_PAYMENT_INPUTS).dropna(
        subset="created_at"
    )
    deduplicated = top_n_per_group(
        dated_payments, "transaction_id", 1, _PAYMENT_INPUTS
    ).drop("position")
    transaction_labels = labels.groupBy("transaction_id").agg(
        F.lit(True).alias("is_labelled"),
        F.min("detected_at").alias("first_detected_at"),
    )
    device_attributes = devices.groupBy("device_id").agg(
        F.bool_or("is_emulator").alias("is_emulator"),
        F.bool_or("is_rooted").alias("is_rooted"),
        F.min("first_seen_at").alias("device_seen_at"),
    )
    trailing_totals = {
        "count_1h": Total(F.lit(1), HOUR),
        "count_24h": Total(F.lit(1), DAY),
        "failures_24h": Total(indicator(~F.col("is_successful")), DAY),
        "count_30d": Total(F.lit(1), 30 * DAY),
        "cents_30d": Total(to_cents("amount"), 30 * DAY),
    }
    with scratch_folder(payments.sparkSession, "transactions") as scratch_dir:
        transactions = materialize(
            deduplicated.join(transaction_labels, "transaction_id", "left"), scratch_dir
        )
        with_velocity = with_trailing_totals(
            transactions, "user_id", "created_at", trailing_totals
        )
        examples = lookup_join(
            with_velocity, device_attributes, "device_id", sized_by=transactions
        ).select(
            "transaction_id",
            "created_at",
            holds("is_labelled").alias("is_fraud"),
            "first_detected_at",
            *[
                feature.cast("double").alias(name)
                for name, feature in _feature_columns().items()
            ],
        )
        return materialize(examples, parent_dir)


def train_payment_model(
    examples: DataFrame,
    cutoff: date,
    seed: int = 42,
    budget: FitBudget = DEFAULT_BUDGET,
) -> TreeModel:
    """Train a random forest on transactions before ``cutoff``, using only labels known by then."""
    historical_examples = examples.filter(
        F.col("created_at") < timestamp_literal(cutoff)
    )
    feature_names = examples.drop(*_NON_FEATURE_COLUMNS).columns
    is_known_fraud = holds(F.col("first_detected_at") < timestamp_literal(cutoff))
    row_count, fraud_count = historical_examples.agg(
        F.count("*"), F.count_if(is_known_fraud)
    ).first()
    class_weight = F.when(
        is_known_fraud, (row_count - fraud_count) / max(fraud_count, 1)
    ).otherwise(1.0)
    training_set = historical_examples.select(
        "transaction_id",
        *feature_names,
        is_known_fraud.alias("known_fraud"),
        class_weight.alias("class_weight"),
    )
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=7, minInstancesPerNode=50, seed=seed
    )
    return fit_trees(
        classifier, training_set, row_count, feature_names, "known_fraud", budget
    )


def _feature_columns() -> dict[str, Column]:
    amount = F.col("amount")
    country_risk = country_risk_level(F.upper(F.trim("country_code")))
    passthrough_columns = (
        "amount",
        "is_successful",
        "is_3ds",
        "is_recurring",
        "is_emulator",
        "is_rooted",
        "count_1h",
        "count_24h",
        "count_30d",
    )
    return {name: F.col(name) for name in passthrough_columns} | {
        "failure_share_24h": ratio("failures_24h", "count_24h"),
        "burst_share": ratio("count_1h", "count_30d"),
        "amount_to_usual": ratio(to_cents(amount), ratio("cents_30d", "count_30d")),
        "is_round_amount": amount % 100 == 0,
        "hour_of_day": F.hour("created_at"),
        "is_weekend": F.weekday(day_of("created_at")) >= 5,
        "device_age_days": calendar_days("device_seen_at", "created_at"),
        "is_card": F.lower("payment_method").contains("card"),
        "is_top_up": F.col("transaction_type") == "top_up",
        "is_high_risk_country": country_risk == "high",
        "is_medium_risk_country": country_risk == "medium",
    }
