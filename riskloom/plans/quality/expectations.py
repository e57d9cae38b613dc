"""Data quality expectations for the landing tables. A deployment can pass its own ``QualityPolicy``."""

from dataclasses import dataclass, field

CHECK_NAMES = ("schema", "freshness", "values", "duplicates", "referential")


@dataclass(frozen=True)
class TableExpectations:
    """Expectations for one table. ``checks`` is the subset of ``CHECK_NAMES`` used in scheduled runs.

    The dictionaries are keyed by column. ``parents`` maps foreign keys to the referenced ``table.column``.
    """

    name: str
    checks: tuple[str, ...] = ()
    column_types: dict[str, str] = field(default_factory=dict)
    max_age_hours: int | None = None
    max_null_percent: dict[str, float] = field(default_factory=dict)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    allowed_values: dict[str, tuple[str, ...]] = field(default_factory=dict)
    unique_key: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.checks) - set(CHECK_NAMES):
            raise ValueError(f"Unknown checks for {self.name}: {sorted(unknown)}.")

    @property
    def key_to_check(self) -> tuple[str, ...]:
        """The configured unique key, defaulting to ``id`` when the duplicates check is enabled."""
        return self.unique_key or (("id",) if "duplicates" in self.checks else ())


@dataclass(frozen=True)
class QualityPolicy:
    tables: tuple[TableExpectations, ...]


DEFAULT_POLICY = QualityPolicy(
    (
        TableExpectations(
            "payments",
            checks=("schema", "freshness", "values", "duplicates"),
            column_types={
                "transaction_id": "bigint",
                "user_id": "bigint",
                "amount": "double",
                "currency": "string",
                "status": "string",
                "created_at": "timestamp",
            },
            max_age_hours=24,
            max_null_percent={"user_id": 1},
            ranges={"amount": (0, 1_000_000)},
            allowed_values={"status": ("pending", "completed", "failed", "refunded")},
            unique_key=("transaction_id",),
            parents={"user_id": "app_users.user_id", "device_id": "devices.device_id"},
        ),
        TableExpectations(
            "app_users",
            checks=("schema", "values", "referential"),
            column_types={
                "user_id": "bigint",
                "email": "string",
                "created_at": "timestamp",
                "status": "string",
            },
            max_age_hours=48,
            max_null_percent={"email": 0},
            allowed_values={
                "account_status": ("active", "inactive", "suspended", "deleted")
            },
        ),
        TableExpectations(
            "activity_logs",
            checks=("schema", "freshness"),
            column_types={
                "id": "bigint",
                "event_name": "string",
                "user_id": "bigint",
                "created_at": "timestamp",
            },
            max_age_hours=6,
            parents={"user_id": "app_users.user_id"},
        ),
        TableExpectations("devices", unique_key=("device_id",)),
        TableExpectations(
            "fraud_labels",
            unique_key=("fraud_event_id",),
            parents={"transaction_id": "payments.transaction_id"},
        ),
        TableExpectations(
            "chargebacks",
            unique_key=("chargeback_id",),
            parents={"transaction_id": "payments.transaction_id"},
        ),
    )
)
