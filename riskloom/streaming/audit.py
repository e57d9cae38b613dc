"""Streaming contact audit trail that handles duplicate and out-of-order versions.

An in-order version only needs the contact's latest version, which is kept in a dedicated table.
Since a late version can precede any existing one, all versions are also appended to a history table
that is only read for late data. Both tables are bucketed by contact. Tables are used instead of
per-contact streaming state, which would have to fit in a single task.

Audit rows are partitioned by the batch that first delivered their version. An in-order batch thus
writes only its own partition, and a late version rewrites only its successor's partition.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.joins import lookup_join
from riskloom.operators.shaping import union_by_name, top_n_per_group
from riskloom.plans.accounts import audit
from riskloom.session import cached, run_concurrently
from riskloom.sources.warehouse import Table, Warehouse
from riskloom.streaming.runtime import BATCH_ID, batch_partitioned_table

_VERSION_SCHEMA = f"""
    version_id bigint, contact_id bigint, name string, email string, role string,
    updated_at timestamp_ntz, updated_by string, {BATCH_ID} bigint
"""


def live_audit_table(warehouse: Warehouse) -> Table:
    return batch_partitioned_table(warehouse, "contact_audit_live", audit.AUDIT_SCHEMA)


def track_changes(
    versions: DataFrame, warehouse: Warehouse, num_buckets: int
) -> DataStreamWriter:
    return versions.select(*audit.VERSION_COLUMNS).writeStream.foreachBatch(
        lambda batch_df, batch_id: process_version_batch(
            batch_df, batch_id, warehouse, num_buckets
        )
    )


def process_version_batch(
    batch_df: DataFrame, batch_id: int, warehouse: Warehouse, num_buckets: int
) -> None:
    """Write audit rows for the new versions in ``batch_df`` and recompute their successors' rows.

    The latest-version table is updated last. A batch replayed after that is treated as late data
    and reads the versions it needs from the history table.
    """
    # The partition column name includes the bucket count, so writes with a different count fail.
    bucket_column = f"bucket_of_{num_buckets}"
    history_table, latest_table = (
        warehouse.table(
            name,
            f"{_VERSION_SCHEMA}, {bucket_column} bigint",
            bucket_column,
            ["contact_id"],
        )
        for name in ("contact_versions_history", "contact_versions_latest")
    )
    metadata_columns = {
        BATCH_ID: F.lit(batch_id),
        bucket_column: F.pmod(F.xxhash64("contact_id"), F.lit(num_buckets)),
    }
    with warehouse.staged(
        "contact_versions", batch_df.withColumns(metadata_columns)
    ) as incoming_df:
        (affected_buckets,) = incoming_df.agg(F.collect_set(bucket_column)).first()
        join_keys = ["contact_id", bucket_column]
        current_df = latest_table.read_partitions(affected_buckets)
        min_versions_df = incoming_df.groupBy(join_keys).agg(
            F.min("version_id").alias("first_arrival")
        )
        late_df = current_df.join(min_versions_df, join_keys).filter(
            F.col("version_id") >= F.col("first_arrival")
        )
        (late_buckets,) = late_df.agg(F.collect_set(bucket_column)).first()
        history_table.compact(late_buckets)
        combined_df = union_by_name(
            [incoming_df, current_df, history_table.read_partitions(late_buckets)]
        )
        affected_history_df = _get_affected_history(
            min_versions_df.drop(bucket_column), combined_df
        )
        with warehouse.staged("contact_histories", affected_history_df) as staged_df:
            writes = [
                partial(_update_audit_table, staged_df, batch_id, warehouse),
                partial(history_table.append, incoming_df),
            ]
            run_concurrently(warehouse.spark, writes)
            latest_df = top_n_per_group(
                staged_df, "contact_id", 1, [F.desc("version_id")]
            )
            latest_table.upsert(latest_df, ["contact_id"], superseded=min_versions_df)


def _update_audit_table(
    versions: DataFrame, batch_id: int, warehouse: Warehouse
) -> None:
    """Replace the audit rows of every affected version, even if it no longer has any changes,
    because a late version can invalidate a change recorded for its successor."""
    is_affected = (F.col(BATCH_ID) == batch_id) | (
        F.col(f"previous.{BATCH_ID}") == batch_id
    )
    with cached(
        audit.with_previous_version(versions, BATCH_ID).filter(is_affected)
    ) as affected_df:
        changes_df = audit.detect_field_changes(affected_df)
        live_audit_table(warehouse).upsert(
            changes_df, ["version_id"], superseded=affected_df
        )


def _get_affected_history(
    min_versions_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Return each contact's versions from ``first_arrival`` onward, plus the preceding version.

    Versions are deduplicated by keeping the record from the earliest batch.
    """
    version_id = F.col("version_id")
    group_key = F.when(version_id >= F.col("first_arrival"), version_id)
    selected_record = F.max_by(
        F.struct(*versions_df.columns), F.struct(version_id, -F.col(BATCH_ID))
    )
    affected_df = lookup_join(versions_df, min_versions_df, "contact_id", "inner")
    return (
        affected_df.groupBy("contact_id", group_key)
        .agg(selected_record.alias("kept"))
        .select("kept.*")
    )
