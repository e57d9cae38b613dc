"""PII erasure and verification for right-to-be-forgotten requests."""

import string
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import all_matches, holds
from riskloom.functions.times import timestamp_literal
from riskloom.operators.joins import lookup_join
from riskloom.operators.shaping import union_by_name
from riskloom.session import run_concurrently
from riskloom.sources.schemas import PERSONAL
from riskloom.sources.warehouse import Warehouse

# Markers and placeholders for erased values.
ANONYMIZED_NAME_PREFIX = "ANON_"
ANONYMIZED_EMAIL_PREFIX = "deleted_"
ANONYMIZED_EMAIL_SUFFIX = "@anonymized.local"
REDACTED_PHONE = "000-000-0000"
REDACTED_ADDRESS = "REDACTED"
ERASED_ACCOUNT_VALUES = {"name": "DELETED USER", "email": "deleted@anonymized.local"}

# A field's PII type is the first of these that appears in its name.
PII_TYPES = ("name", "email", "phone", "address")

_OWNER_COLUMN = "_owner"


@dataclass(frozen=True)
class PiiTable:
    """A warehouse table with PII ``fields``.

    The first field indicates whether a row is already erased; set ``each_field`` to check fields
    independently. If the PII type varies by row, ``kind_column`` holds it, and rows whose type is
    not in ``PII_TYPES`` are left unchanged. A table without ``account_column`` resolves it through
    ``link``, a lookup table and join key given as ``table.column``. ``id_column`` identifies a row
    in PII listings.
    """

    name: str
    fields: tuple[str, ...]
    account_column: str = "account_id"
    each_field: bool = False
    kind_column: str = ""
    link: str = ""
    id_column: str = ""

    def __post_init__(self) -> None:
        if not self.fields:
            raise ValueError(f"{self.name} lists no personal fields.")
        if not self.kind_column:
            for field in self.fields:
                infer_pii_type(field)

    def owners(self, warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
        """Return this table's keys owned by ``accounts``, each with its lowest matching account id."""
        if not self.link:
            return accounts.select(
                F.col(_OWNER_COLUMN).alias(self.account_column), _OWNER_COLUMN
            )
        link_table, join_key = self.link.rsplit(".", 1)
        pairs = (
            warehouse.existing_table(link_table)
            .read()
            .select(join_key, self.account_column)
            .distinct()
        )
        matched = lookup_join(
            pairs.toDF(join_key, _OWNER_COLUMN), accounts, _OWNER_COLUMN, "left_semi"
        )
        return matched.groupBy(join_key).agg(F.min(_OWNER_COLUMN).alias(_OWNER_COLUMN))

    def replacement(self, field: str, salt: str) -> Column:
        """Return the pseudonym for ``field`` based on the row's owner, or null if it is not PII."""
        pseudonyms = build_pseudonyms(F.col(_OWNER_COLUMN), salt)
        if not self.kind_column:
            return pseudonyms[infer_pii_type(field)]
        pii_type = F.col(self.kind_column)
        return F.coalesce(
            *[F.when(pii_type == name, value) for name, value in pseudonyms.items()]
        )

    def is_exposed(self, field: str) -> Column:
        indicator = F.col(self.witness_of(field))
        is_erased = holds(
            indicator.startswith(ANONYMIZED_NAME_PREFIX)
            | indicator.startswith(ANONYMIZED_EMAIL_PREFIX)
        )
        return ~is_erased & (
            F.col(self.kind_column).isin(*PII_TYPES) if self.kind_column else True
        )

    def witness_of(self, field: str) -> str:
        return field if self.each_field else self.fields[0]


def infer_pii_type(field: str) -> str:
    for pii_type in PII_TYPES:
        if pii_type in field.lower():
            return pii_type
    raise ValueError(
        f"Cannot tell how to erase {field!r}: its name has none of {PII_TYPES} in it."
    )


@dataclass(frozen=True)
class ErasurePolicy:
    """The tables to erase PII from. A secret ``salt`` stops others from recomputing pseudonyms."""

    tables: tuple[PiiTable, ...] = (PiiTable("contact_versions", PII_TYPES),)
    accounts_table: str = "app_users"
    salt: str = ""

    def __post_init__(self) -> None:
        if len(set(self.table_names)) < len(self.table_names):
            raise ValueError(
                "A policy names each table once, the accounts table included."
            )

    @property
    def table_names(self) -> list[str]:
        return [self.accounts_table, *(table.name for table in self.tables)]


DEFAULT_POLICY = ErasurePolicy()

# Covers the PII in the landing tables and the audit trail.
WAREHOUSE_POLICY = ErasurePolicy(
    (
        PiiTable("contact_versions", PII_TYPES, id_column="version_id"),
        PiiTable(
            "signups", ("email", "ip_address"), "user_id", True, id_column="user_id"
        ),
        PiiTable("payments", ("ip_address",), "user_id", id_column="transaction_id"),
        PiiTable(
            "contact_audit",
            ("old_value", "new_value"),
            each_field=True,
            kind_column="field_changed",
            link="contact_versions.contact_id",
            id_column="version_id",
        ),
    )
)


def build_pseudonyms(account_id: Column, salt: str) -> dict[str, Column]:
    """Build the replacement for each PII type, determined only by the account id and salt."""
    digest = F.sha2(F.concat_ws(":", F.lit(salt), account_id.cast("string")), 256)
    base_26 = F.lpad(F.conv(F.substring(digest, 9, 15), 16, 26), 13, "0")
    base_26_digits = (string.digits + string.ascii_uppercase)[:26]
    letters = F.translate(
        F.substring(base_26, -8, 8), base_26_digits, string.ascii_uppercase
    )
    return {
        "name": F.concat(F.lit(ANONYMIZED_NAME_PREFIX), letters),
        "email": F.concat(
            F.lit(ANONYMIZED_EMAIL_PREFIX),
            F.substring(digest, 1, 8),
            F.lit(ANONYMIZED_EMAIL_SUFFIX),
        ),
        "phone": F.lit(REDACTED_PHONE),
        "address": F.lit(REDACTED_ADDRESS),
    }


def get_pending_accounts(warehouse: Warehouse, policy: ErasurePolicy) -> DataFrame:
    """Return the ids of forgotten accounts that are not yet marked as anonymized."""
    is_pending = (F.col("account_status") == "forgotten") & F.col(
        "anonymized_at"
    ).isNull()
    accounts = warehouse.existing_table(policy.accounts_table).read()
    return accounts.filter(is_pending).select(F.col("user_id").alias(_OWNER_COLUMN))


def erase_pending_accounts(
    warehouse: Warehouse,
    now: datetime,
    policy: ErasurePolicy = DEFAULT_POLICY,
    pending: DataFrame | None = None,
) -> dict[str, int]:
    """Erase the pending accounts' PII and return the number of rows updated per table.

    Accounts are marked last and erased rows are skipped, so an interrupted run is safe to retry.
    Pseudonyms are computed at write time, so there is no mapping table to leak.

    Pass a materialized ``get_pending_accounts`` result as ``pending`` to avoid recomputing it for
    each table and to give Spark accurate size statistics for choosing join strategies.
    """
    pending = get_pending_accounts(warehouse, policy) if pending is None else pending

    def erase_pii(table: PiiTable) -> tuple[str, int]:
        exposed = {field: table.is_exposed(field) for field in table.fields}
        assignments = {
            field: F.when(is_exposed, table.replacement(field, policy.salt)).otherwise(
                F.col(field)
            )
            for field, is_exposed in exposed.items()
        }
        owners = table.owners(warehouse, pending)
        target = warehouse.existing_table(table.name)
        # Stage linked keys: the update reads them twice, and resolving them costs a scan and a join.
        with (
            warehouse.staged("owners", owners) if table.link else nullcontext(owners)
        ) as keys:
            return table.name, target.update(
                keys, assignments, reduce(or_, exposed.values())
            )

    # Linked tables read another table, so they run after that table has been rewritten.
    independent_tasks = [
        partial(erase_pii, table) for table in policy.tables if not table.link
    ]
    update_counts = run_concurrently(warehouse.spark, independent_tasks)
    update_counts += [erase_pii(table) for table in policy.tables if table.link]

    placeholders = {name: F.lit(value) for name, value in ERASED_ACCOUNT_VALUES.items()}
    accounts = warehouse.existing_table(policy.accounts_table)
    account_count = accounts.update(
        pending.toDF("user_id"),
        placeholders | {"anonymized_at": timestamp_literal(now)},
    )
    return dict([*update_counts, (policy.accounts_table, account_count)])


def list_pii_values(
    warehouse: Warehouse, accounts: DataFrame, policy: ErasurePolicy
) -> DataFrame:
    """List every PII field of every stored row, flagging those ``erased`` for ``accounts``."""

    def unpivot_pii_fields(table: PiiTable) -> DataFrame:
        def build_field_struct(field: str) -> Column:
            indicator = table.witness_of(field)
            is_replaced = holds(
                F.col(indicator) == table.replacement(indicator, policy.salt)
            )
            is_erased = (F.col(_OWNER_COLUMN).isNotNull() & is_replaced).alias("erased")
            return F.struct(
                F.lit(field).alias("column_name"),
                F.col(field).alias("value"),
                is_erased,
            )

        def column_or_null(column: str) -> Column:
            return F.col(column) if column else F.lit(None)

        owners = table.owners(warehouse, accounts)
        join_key = owners.columns[0]
        df = warehouse.existing_table(table.name).read()
        required_columns = sorted(
            {join_key, table.id_column, table.kind_column, *table.fields} - {""}
        )
        return lookup_join(df.select(required_columns), owners, join_key).select(
            F.lit(table.name).alias("table_name"),
            column_or_null(table.id_column).cast("bigint").alias("record_id"),
            column_or_null(table.kind_column).cast("string").alias("field_changed"),
            F.inline(F.array(*map(build_field_struct, table.fields))),
        )

    return union_by_name(map(unpivot_pii_fields, policy.tables)).withMetadata(
        "value", {PERSONAL: True}
    )


def find_incomplete_erasures(
    accounts: DataFrame, versions: DataFrame, fields: Sequence[str] = PII_TYPES
) -> DataFrame:
    """Find accounts marked as erased whose contacts still contain PII. The values are omitted."""
    exposed = {field: holds(~_is_erased_value(field)) for field in sorted(fields)}
    erased_accounts = accounts.select(
        F.col("user_id").alias("account_id"), "anonymized_at"
    ).dropna()
    return (
        versions.filter(F.array_contains(F.array(*exposed.values()), True))
        .withColumns(exposed)
        .select("account_id", "version_id", "contact_id", *exposed)
        .transform(lookup_join, erased_accounts, "account_id", "inner")
        .groupBy("account_id", "anonymized_at")
        .agg(
            F.count_distinct("version_id").alias("exposed_versions"),
            F.count_distinct("contact_id").alias("exposed_contacts"),
            all_matches({field: F.bool_or(field) for field in exposed}).alias(
                "exposed_fields"
            ),
        )
    )


def _is_erased_value(field: str) -> Column:
    value = F.col(field)
    return {
        "name": value.startswith(ANONYMIZED_NAME_PREFIX),
        "email": value.startswith(ANONYMIZED_EMAIL_PREFIX)
        & value.endswith(ANONYMIZED_EMAIL_SUFFIX),
        "phone": value == REDACTED_PHONE,
        "address": value == REDACTED_ADDRESS,
    }[infer_pii_type(field)]
