"""Tests for the account jobs. All names, addresses and salts are synthetic."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.clock import DEFAULT_AS_OF
from riskloom.plans.accounts import jobs
from riskloom.plans.accounts.erasure import ErasurePolicy, PiiTable, build_pseudonyms
from riskloom.sources.landing import read_table
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.warehouse import Table
from riskloom.sql_files import load_sql
from tests.comparison import assert_matches_sql
from tests.support import list_data_files, collect_sorted_tuples

ACCOUNTS = [
    {"user_id": 1, "name": "Secret", "account_status": "forgotten"},
    {"user_id": 2, "name": "Kept", "account_status": "Forgotten"},
    {
        "user_id": 3,
        "name": "Done",
        "account_status": "forgotten",
        "anonymized_at": "2024-01-01",
    },
]
TO_ERASE = [(1, "Secret"), (1, None), (1, "ANONxSecret")]
TO_KEEP = [(1, "ANON_X"), (2, "B"), (3, "C"), (None, "D")]
CONTACTS = [
    {
        "version_id": i,
        "contact_id": i,
        "account_id": account_id,
        "name": name,
        "phone": "555-0100",
    }
    for i, (account_id, name) in enumerate(TO_ERASE + TO_KEEP)
]


@pytest.fixture
def stored(spark, landing, warehouse):
    tables = {"app_users": ACCOUNTS, "contact_versions": CONTACTS}
    data_dir = landing(**tables)
    warehouse.publish_all({name: read_table(spark, data_dir, name) for name in tables})
    return warehouse


def run_erasure(warehouse, **options):
    return dict(
        jobs.erase_forgotten_accounts(
            warehouse.spark, warehouse.root, **options
        ).collect()
    )


def test_erases_pending_accounts_and_contacts_idempotently(stored):
    assert run_erasure(stored) == {"contact_versions": 3, "app_users": 1}
    contacts = collect_sorted_tuples(
        stored.table("contact_versions").read(), "version_id", "name", "phone"
    )
    (erased_values,) = {contact[1:] for contact in contacts[:3]}
    assert erased_values[0].startswith("ANON_") and erased_values[1] == "000-000-0000"
    assert contacts[3:] == [
        (row["version_id"], row["name"], row["phone"]) for row in CONTACTS[3:]
    ]
    assert collect_sorted_tuples(
        stored.table("app_users").read(), "name", "email", "anonymized_at"
    ) == [
        ("DELETED USER", "deleted@anonymized.local", DEFAULT_AS_OF),
        ("Done", None, datetime(2024, 1, 1)),
        ("Kept", None, None),
    ]

    files = list_data_files(stored.root)
    assert not [
        file for file in files if "Secret" in str(pq.read_table(file).to_pylist())
    ]
    assert run_erasure(stored) == {"contact_versions": 0, "app_users": 0}
    assert list_data_files(stored.root) == files


def test_accounts_stay_pending_until_every_table_is_erased(spark, stored):
    tickets_spec = PiiTable("tickets", ("customer_name", "customer_email"), "owner")
    policy = ErasurePolicy((PiiTable("contact_versions", ("name",)), tickets_spec))
    with pytest.raises(ValueError, match="no table tickets"):
        run_erasure(stored, policy=policy)

    schema = "owner bigint, customer_name string, customer_email string, month int"
    tickets_table = stored.table("tickets", schema, partition_by="month")
    tickets_table.append(
        create_local_dataframe(spark, [(1, "Secret", "s@a.example", 1)], schema)
    )
    assert run_erasure(stored, policy=policy) == {
        "contact_versions": 0,
        "tickets": 1,
        "app_users": 1,
    }
    contact_names = collect_sorted_tuples(
        stored.table("contact_versions").read().filter("version_id = 0"), "name"
    )
    assert collect_sorted_tuples(tickets_table.read(), "customer_name") == contact_names


def test_pii_table_rejects_unsupported_column_on_init():
    with pytest.raises(ValueError, match="birthday"):
        PiiTable("people", ("name", "birthday"))


def test_pseudonyms_are_well_formed_and_differ_by_account_and_salt(spark):
    pseudonyms_per_salt = [
        collect_sorted_tuples(
            spark.range(2_000).withColumns(build_pseudonyms(F.col("id"), salt)),
            "name",
            "email",
        )
        for salt in ("one", "another")
    ]
    names, emails = zip(*sum(pseudonyms_per_salt, []))
    assert len(set(names)) == len(set(emails)) == 4_000
    assert all(re.fullmatch("ANON_[A-Z]{8}", name) for name in names)
    assert all(
        re.fullmatch(r"deleted_[0-9a-f]{8}@anonymized\.local", email)
        for email in emails
    )


def test_appends_missing_users_idempotently(spark, any_dir, warehouse):
    warehouse.publish("app_users", read_table(spark, any_dir, "app_users"))
    existing_files = list_data_files(warehouse.root)
    users_df = jobs.users_insert_if_absent(spark, any_dir, warehouse.root)
    assert_matches_sql(
        users_df, load_sql(jobs.__package__, "registered_users"), any_dir
    )
    assert existing_files <= list_data_files(warehouse.root)
    rerun_df = jobs.users_insert_if_absent(spark, any_dir, warehouse.root)
    assert collect_sorted_tuples(rerun_df, "inserted") == [(False,)] * users_df.count()


def test_audit_trail_loads_incrementally_without_duplicates(
    spark, odd_dir, landing, warehouse
):
    versions = pq.read_table(f"{odd_dir}/contact_versions.parquet").to_pylist()
    initial_dir = landing(
        contact_versions=[row for row in versions if row["version_id"] < 100]
    )
    for data_dir in (initial_dir, odd_dir, odd_dir):
        audit_df = jobs.user_audit_trail(spark, data_dir, warehouse.root)
    assert_matches_sql(
        audit_df, load_sql(jobs.__package__, "user_audit_trail"), odd_dir
    )


def test_daily_export_overwrites_only_its_own_date(spark, odd_dir, warehouse):
    jobs.user_audit_daily_export(spark, odd_dir, warehouse.root, datetime(2024, 6, 30))
    previous_day_files = list_data_files(
        warehouse.path("exports/contact_audit_2024-06-30")
    )
    for _ in range(2):
        export_df = jobs.user_audit_daily_export(spark, odd_dir, warehouse.root)
    assert_matches_sql(
        export_df, load_sql(jobs.__package__, "user_audit_daily_export"), odd_dir
    )
    assert previous_day_files and previous_day_files <= list_data_files(warehouse.root)


def test_warehouse_erasure_matches_sql_ignoring_pseudonyms(spark, any_dir):
    masked_value = F.col("value")
    pseudonym_patterns = {
        "name": "^ANON_[A-Z]{8}$",
        "email": r"^deleted_[0-9a-f]{8}@anonymized\.local$",
    }
    for pii_type, pattern in pseudonym_patterns.items():
        masked_value = F.regexp_replace(masked_value, pattern, f"{pii_type} pseudonym")
    fields_df = jobs.erase_across_warehouse(spark, any_dir)
    masked_df = fields_df.withColumn(
        "value", F.when(F.col("erased"), masked_value).otherwise(F.col("value"))
    )
    assert_matches_sql(masked_df, load_sql(jobs.__package__, "erased_fields"), any_dir)


def test_audit_rows_use_pseudonym_of_min_pending_account_id_per_contact(spark, landing):
    users = [{"user_id": user_id, "account_status": "forgotten"} for user_id in (2, 3)]
    versions = [
        {
            "version_id": i,
            "contact_id": 1,
            "account_id": account_id,
            "name": f"Name {i}",
        }
        for i, account_id in enumerate([3, 2, 1])
    ]
    fields_df = jobs.erase_across_warehouse(
        spark, landing(app_users=users, contact_versions=versions)
    )
    (account_2_pseudonym,) = collect_sorted_tuples(
        fields_df.filter("record_id = 1 AND column_name = 'name'"), "value"
    )
    assert (
        collect_sorted_tuples(fields_df.filter("table_name = 'contact_audit'"), "value")
        == [account_2_pseudonym] * 4
    )


def test_updates_use_materialized_keys_and_preserve_null_and_duplicate_rows(
    spark, landing, warehouse, monkeypatch
):
    key_files = []
    update_counts = {}
    original_update = Table.update

    def spy_update(table, keys_df, *args):
        key_files.extend(keys_df.inputFiles())
        table_name = Path(table.path).name
        update_counts[table_name] = original_update(table, keys_df, *args)
        return update_counts[table_name]

    monkeypatch.setattr(Table, "update", spy_update)
    data_dir = landing(
        app_users=[*ACCOUNTS, ACCOUNTS[0], {"account_status": "forgotten"}],
        contact_versions=[row | {"contact_id": 1} for row in CONTACTS[:2]] * 2,
        payments=[{"user_id": user_id} for user_id in (1, 1, 2, None)],
    )
    jobs.erase_across_warehouse(spark, data_dir, warehouse.root)
    assert update_counts == dict(
        app_users=2, contact_versions=4, contact_audit=1, payments=2, signups=0
    )
    ip_addresses = collect_sorted_tuples(
        warehouse.table("payments").read(), "user_id", "ip_address"
    )
    assert ip_addresses == [(None, None), (1, "REDACTED"), (1, "REDACTED"), (2, None)]
    assert {table_dir.name for table_dir in Path(warehouse.root).iterdir()} == set(
        update_counts
    )
    assert key_files and not [
        file for file in key_files if update_counts.keys() & Path(file).parts
    ]
