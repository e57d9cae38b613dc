"""Contact audit trail, derived from a change feed of full-row snapshots taken after each change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import month_number, in_date_range
from riskloom.operators.joins import lookup_join
from riskloom.operators.windows import with_previous
from riskloom.sources.files import read_csv_with_line_numbers, write_csv
from riskloom.sources.literals import to_struct_type
from riskloom.sources.warehouse import Table, Warehouse

# The order of these fields determines the order of changes within a version.
AUDITED_FIELDS = ("name", "email", "role")

AUDIT_TABLE = "contact_audit"
AUDIT_KEYS = ("version_id", "field_changed")
AUDIT_SCHEMA = """
    version_id bigint, field_changed string, contact_id bigint, old_value string,
    new_value string, changed_at timestamp_ntz, changed_by string
"""
EXPORT_SCHEMA = """
    contact_id bigint, field_changed string, old_value string, new_value string,
    changed_at timestamp_ntz
"""

# The contact version columns required for auditing.
VERSION_COLUMNS = (
    "version_id",
    "contact_id",
    *AUDITED_FIELDS,
    "updated_at",
    "updated_by",
)


def get_audit_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        AUDIT_TABLE, f"{AUDIT_SCHEMA}, yyyymm int", partition_by="yyyymm"
    )


def with_previous_version(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate versions and add the prior version's audited and extra columns as ``previous``."""
    projected = versions.select(*VERSION_COLUMNS, *extra_columns)
    return with_previous(
        projected, "contact_id", "version_id", (*AUDITED_FIELDS, *extra_columns)
    )


def detect_field_changes(versions_with_previous: DataFrame) -> DataFrame:
    """Return one row for each audited field that changed since the previous version.

    A contact's first version is an insert, not a change. The comparison is null-safe.
    """
    comparisons = [
        F.struct(
            F.lit(name).alias("field_changed"),
            F.col(f"previous.{name}").alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in AUDITED_FIELDS
    ]
    return (
        versions_with_previous.filter(F.col("previous").isNotNull())
        .select("*", F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .drop("previous", *AUDITED_FIELDS)
        .withColumnsRenamed({"updated_at": "changed_at", "updated_by": "changed_by"})
    )


def record_changes(table: Table, versions: DataFrame) -> None:
    """Append the changes not yet in ``table``. A new table is created atomically."""
    month = month_number("changed_at")
    changes = detect_field_changes(with_previous_version(versions)).withColumn(
        "yyyymm", month
    )
    if table.partitions():
        table.insert_absent(changes, AUDIT_KEYS)
    else:
        # Include partition 0 (undated changes) so the table is created even with no changes.
        table.replace_partitions(changes, [0])


def export_day(versions: DataFrame, warehouse: Warehouse, day: date) -> str:
    """Overwrite the CSV export of the changes made on ``day``, in audit order; return its path."""
    updated_ids = (
        versions.filter(in_date_range("updated_at", day, day))
        .select("contact_id")
        .distinct()
    )
    histories = lookup_join(
        versions.select(*VERSION_COLUMNS), updated_ids, "contact_id", "left_semi"
    )
    field_order = F.array_position(F.lit(list(AUDITED_FIELDS)), F.col("field_changed"))
    path = warehouse.path(f"exports/contact_audit_{day:%Y-%m-%d}")
    with warehouse.staged("contact_histories", histories) as staged:
        changes = detect_field_changes(with_previous_version(staged)).filter(
            in_date_range("changed_at", day, day)
        )
        write_csv(
            changes.orderBy("version_id", field_order).to(
                to_struct_type(EXPORT_SCHEMA)
            ),
            path,
        )
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_with_line_numbers(spark, path, EXPORT_SCHEMA)
