"""Device dimension with usage metrics and trust scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import money_sum
from riskloom.functions.rules import first_match, sum_points
from riskloom.operators.joins import lookup_join
from riskloom.plans.fraud.staging import FraudSources

# Points deducted from a device's base trust score of 100, per flag and per confirmed fraud event.
TRUST_PENALTIES = {"is_emulator": 40, "is_rooted": 30, "shared_device": 20}
PENALTY_PER_FRAUD = 10


def build_device_dimension(sources: FraudSources) -> DataFrame:
    """Return one row per staged device with its usage, confirmed fraud, trust score and tier."""
    usage = sources.payments.groupBy("device_id").agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("user_id").alias("unique_users"),
        money_sum("amount").alias("total_amount"),
        F.min("created_at").alias("first_transaction_at"),
        F.max("created_at").alias("last_transaction_at"),
    )
    device_stats = usage.join(_count_confirmed_fraud(sources), "device_id", "left")
    trust_score = (
        100 - sum_points(TRUST_PENALTIES) - PENALTY_PER_FRAUD * F.col("fraud_count")
    )
    tier_conditions = {
        "untrusted": F.col("is_emulator") | F.col("has_fraud_history"),
        "suspicious": F.col("is_rooted") | F.col("shared_device"),
        "trusted": F.col("transaction_count") > 10,
    }
    devices = sources.devices.select(
        "device_id",
        "device_fingerprint",
        *sources.devices.drop("device_id", "device_fingerprint", "user_id").columns,
    )
    return (
        lookup_join(devices, device_stats, "device_id")
        .fillna(0, device_stats.drop("device_id").columns)
        .withColumn("shared_device", F.col("unique_users") > 3)
        .withColumn("has_fraud_history", F.col("fraud_count") > 0)
        .withColumn("trust_score", F.greatest(trust_score, F.lit(0)).cast("int"))
        .withColumn("trust_tier", first_match(tier_conditions, "unknown"))
    )


def _count_confirmed_fraud(sources: FraudSources) -> DataFrame:
    fraud_counts = (
        sources.labels.filter("is_confirmed")
        .groupBy("transaction_id")
        .agg(F.count("fraud_event_id").alias("findings"))
    )
    return (
        lookup_join(sources.payments, fraud_counts, "transaction_id", "inner")
        .groupBy("device_id")
        .agg(F.sum("findings").alias("fraud_count"))
    )
