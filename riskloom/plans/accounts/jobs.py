"""Entry points for registration, auditing and erasure."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.clock import DEFAULT_AS_OF
from riskloom.plans.accounts import audit, erasure, registration
from riskloom.plans.loading.copies import LoadPolicy, SourceTable, load_missing_tables
from riskloom.sources.folders import materialize
from riskloom.sources.landing import read_table
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.schemas import LANDING_SCHEMAS
from riskloom.sources.warehouse import Warehouse


def users_insert_if_absent(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Insert new signups into the warehouse's user table and return all users."""
    users = registration.users_table(Warehouse.open(spark, warehouse_dir))
    return registration.register_users(users, read_table(spark, data_dir, "signups"))


def user_audit_trail(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new contact changes to the audit table and return its contents."""
    table = audit.get_audit_table(Warehouse.open(spark, warehouse_dir))
    audit.record_changes(table, _read_contact_versions(spark, data_dir))
    return table.read().drop("yyyymm")


def user_audit_daily_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the day's contact changes as CSV, and return the export with its line numbers."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    path = audit.export_day(
        _read_contact_versions(spark, data_dir), warehouse, as_of.date()
    )
    return audit.read_export(spark, path)


def erase_forgotten_accounts(
    spark: SparkSession,
    warehouse_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    policy: erasure.ErasurePolicy = erasure.DEFAULT_POLICY,
) -> DataFrame:
    """Erase forgotten accounts' PII from the warehouse and return updated row counts per table."""
    update_counts = erasure.erase_pending_accounts(
        Warehouse.open(spark, warehouse_dir), as_of, policy
    )
    return create_local_dataframe(
        spark, update_counts.items(), "table_name string, rows_erased bigint"
    )


def erase_across_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: erasure.ErasurePolicy = erasure.WAREHOUSE_POLICY,
) -> DataFrame:
    """Load the policy's tables, build the contact audit trail and erase forgotten accounts' PII.

    Existing tables are not reloaded or audited again. Returns the resulting value of every PII
    field and whether this run erased it.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    landing_tables = [
        SourceTable(name) for name in policy.table_names if name in LANDING_SCHEMAS
    ]
    load_missing_tables(warehouse, data_dir, LoadPolicy(tuple(landing_tables)))
    if audit.AUDIT_TABLE in policy.table_names and not warehouse.has_table(
        audit.AUDIT_TABLE
    ):
        versions = warehouse.existing_table("contact_versions").read()
        audit.record_changes(audit.get_audit_table(warehouse), versions)
    pending = materialize(erasure.get_pending_accounts(warehouse, policy))
    erasure.erase_pending_accounts(warehouse, as_of, policy, pending)
    return erasure.list_pii_values(warehouse, pending, policy)


def erasure_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the erased accounts whose contacts still contain PII."""
    return erasure.find_incomplete_erasures(
        read_table(spark, data_dir, "app_users"),
        _read_contact_versions(spark, data_dir),
    )


def _read_contact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_versions")
