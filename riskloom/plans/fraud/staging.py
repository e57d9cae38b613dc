"""The four staged source tables of the fraud marts and their data quality constraints."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.constraints import AcceptedValues, NotNull, Unique
from riskloom.sources.landing import read_table

# Accepted values for the categorical columns used by the marts.
PAYMENT_STATUSES = ("pending", "completed", "failed", "cancelled")
ACCOUNT_STATUSES = ("active", "suspended", "banned", "deleted")
FRAUD_TYPES = (
    "chargeback",
    "account_takeover",
    "synthetic_identity",
    "friendly_fraud",
    "card_testing",
)

STAGING_CONSTRAINTS = (
    Unique("payments", "transaction_id"),
    NotNull("payments", "transaction_id"),
    NotNull("payments", "user_id"),
    NotNull("payments", "amount"),
    AcceptedValues("payments", "status", PAYMENT_STATUSES),
    Unique("app_users", "user_id"),
    NotNull("app_users", "user_id"),
    AcceptedValues("app_users", "account_status", ACCOUNT_STATUSES),
    Unique("devices", "device_id"),
    NotNull("devices", "device_id"),
    Unique("fraud_labels", "fraud_event_id"),
    NotNull("fraud_labels", "fraud_event_id"),
    AcceptedValues("fraud_labels", "fraud_type", FRAUD_TYPES),
)


@dataclass(frozen=True)
class FraudSources:
    """Staged source tables, each loaded lazily by name through ``raw``.

    Payments and devices with a null ID are dropped. Duplicates are kept so that the constraint
    checks can report them.
    """

    raw: Callable[[str], DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "FraudSources":
        return cls(partial(read_table, spark, data_dir))

    @cached_property
    def payments(self) -> DataFrame:
        return self.raw("payments").filter(F.col("transaction_id").isNotNull())

    @cached_property
    def users(self) -> DataFrame:
        return self.raw("app_users")

    @cached_property
    def devices(self) -> DataFrame:
        return self.raw("devices").filter(F.col("device_id").isNotNull())

    @cached_property
    def labels(self) -> DataFrame:
        return self.raw("fraud_labels")

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "payments": self.payments,
            "app_users": self.users,
            "devices": self.devices,
            "fraud_labels": self.labels,
        }
