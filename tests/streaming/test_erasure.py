"""Erasure tests for the audit stream. All names and email addresses are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from riskloom.config import load_settings
from riskloom.plans.accounts.erasure import ErasurePolicy
from riskloom.plans.accounts.jobs import erase_across_warehouse
from riskloom.streaming import audit, jobs
from tests.support import list_data_files, make_landing_table, collect_sorted_tuples

POLICY_FILE = Path(__file__).parents[2] / "examples" / "erasure_with_audit_stream.toml"


def make_contact_version(version_id, account_id, name, role=None):
    contact = {"name": name, "email": f"{name}@example.com", "role": role}
    return {
        "version_id": version_id,
        "contact_id": account_id,
        "account_id": account_id,
        **contact,
    }


def test_erasure_covers_audit_stream_tables_and_stream_resumes(
    spark, landing, warehouse, tmp_path_factory
):
    inbox = tmp_path_factory.mktemp("inbox")

    def ingest_batch(batch_name, rows):
        pq.write_table(
            make_landing_table("contact_versions", rows),
            inbox / f"{batch_name}.parquet",
        )
        jobs.stream_user_audit(
            spark, inbox, warehouse.root, buckets=1
        ).awaitTermination()

    def warehouse_contains(text):
        files = list_data_files(warehouse.root)
        return any(
            text in str(pq.ParquetFile(file).read().to_pylist()) for file in files
        )

    versions = [
        make_contact_version(1, 1, "Secret"),
        make_contact_version(2, 1, "Secret2"),
        make_contact_version(3, 2, "Kept"),
    ]
    ingest_batch("first", versions)
    assert warehouse_contains("Secret")

    users = [{"user_id": 1, "account_status": "forgotten"}, {"user_id": 2}]
    data_dir = landing(app_users=users, contact_versions=versions)
    policy = load_settings(ErasurePolicy, POLICY_FILE)
    erase_across_warehouse(spark, data_dir, warehouse.root, policy=policy)
    ingest_batch("second", [make_contact_version(4, 2, "Kept", role="owner")])

    assert warehouse_contains("Kept") and not warehouse_contains("Secret")
    audit_trail = collect_sorted_tuples(
        audit.live_audit_table(warehouse).read(), "version_id", "field_changed"
    )
    assert audit_trail == [(2, "email"), (2, "name"), (4, "role")]
