"""Staging for payments and chargebacks: case normalization, flag defaults and derived columns.

Classification runs on the raw values, before case normalization, so ``ng`` is not a high-risk
country and ``Fraud`` is not a fraud chargeback.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import MONEY
from riskloom.functions.rules import first_match, holds, indicator
from riskloom.functions.times import calendar_days, day_of, month_label, sunday_week
from riskloom.operators.joins import lookup_join

# Countries with elevated chargeback rates, by risk level.
COUNTRY_RISK_LEVELS = {"high": ("NG", "PK", "RU"), "medium": ("BR", "IN")}


def country_risk_level(country: Column) -> Column:
    level_conditions = {
        level: country.isin(*codes) for level, codes in COUNTRY_RISK_LEVELS.items()
    }
    return first_match(level_conditions, "low")


def stage_payments(payments: DataFrame) -> DataFrame:
    day = day_of("created_at")
    return payments.select(
        "transaction_id",
        F.col("user_id").alias("customer_id"),
        F.col("amount").cast(MONEY),
        day.alias("transaction_day"),
        F.hour("created_at").alias("transaction_hour"),
        F.dayofweek(day).alias("transaction_day_of_week"),
        F.month(day).alias("transaction_month"),
        F.upper("currency").alias("currency"),
        F.upper("country_code").alias("country_code"),
        F.lower("plan").alias("plan_name"),
        F.lower("payment_method").alias("payment_method"),
        F.lower("device_type").alias("device_type"),
        holds("is_3ds").alias("is_3ds_enabled"),
        holds("is_recurring").alias("is_recurring"),
        country_risk_level(payments["country_code"]).alias("country_risk_level"),
    )


def mark_charged_back(staged_payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add ``has_chargeback`` without duplicating payments that have multiple chargebacks."""
    disputed = chargebacks.groupBy("transaction_id").agg(
        F.lit(True).alias("is_disputed")
    )
    return lookup_join(staged_payments, disputed, "transaction_id").select(
        *staged_payments.drop("country_risk_level").columns,
        holds("is_disputed").alias("has_chargeback"),
        "country_risk_level",
    )


def stage_chargebacks(chargebacks: DataFrame) -> DataFrame:
    amount = F.col("amount").cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    won = F.col("dispute_won")
    outcome_conditions = {"won": won, "lost": ~won, "pending": F.col("dispute_filed")}
    derived_columns = {
        "chargeback_amount": amount,
        "chargeback_day": day_of("chargeback_date"),
        "chargeback_year_month": month_label("chargeback_date"),
        "chargeback_week": sunday_week("chargeback_date"),
        "days_to_chargeback": calendar_days("transaction_date", "chargeback_date"),
        "days_to_resolution": calendar_days("chargeback_date", "resolution_date"),
        "is_fraud_chargeback": indicator(F.col("reason_category") == "fraud"),
        "dispute_outcome": first_match(outcome_conditions, "not_disputed"),
        "net_chargeback_loss": F.when(won, zero).otherwise(amount),
        "recovered_amount": F.when(won, amount).otherwise(zero),
    }
    normalizers = {
        F.lower: ("reason_category", "payment_method", "plan", "status"),
        F.upper: ("currency", "country"),
        holds: ("is_3ds", "is_recurring", "dispute_filed"),
    }
    normalized_columns = {
        name: normalize(name)
        for normalize, names in normalizers.items()
        for name in names
    }
    return (
        chargebacks.withColumns(derived_columns)
        .withColumns(normalized_columns)
        .drop("amount")
    )
