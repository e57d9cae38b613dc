import math
from pathlib import Path

import pytest

from riskloom.plans.loading import copies, jobs
from riskloom.plans.loading.copies import CopyMismatchError, LoadPolicy, SourceTable
from riskloom.sources.warehouse import Table
from tests.support import list_data_files, collect_sorted_tuples

USERS_LOAD_POLICY = LoadPolicy((SourceTable("app_users"),))


@pytest.fixture
def data_dir(landing):
    scores = [0.0, -0.0, math.nan, math.nan, None]
    return landing(
        app_users=[{"user_id": 1, "engagement_score": score} for score in scores]
    )


def test_signed_zeros_and_nans_each_count_as_one_distinct_value(spark, data_dir):
    profile_df = jobs.warehouse_tables_load(spark, data_dir, policy=USERS_LOAD_POLICY)
    assert collect_sorted_tuples(profile_df.filter("data_type = 'double'")) == [
        ("app_users", "engagement_score", "double", 5, 1, 2)
    ]


def test_mismatched_copy_is_not_published_and_valid_copy_is_not_reloaded(
    warehouse, data_dir
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(CopyMismatchError):
        original_arrange = Table._arrange
        patch.setattr(
            Table, "_arrange", lambda *args: original_arrange(*args).fillna(1.0)
        )
        copies.load_missing_tables(warehouse, data_dir, USERS_LOAD_POLICY)
    assert not warehouse.has_table("app_users")

    assert (
        copies.load_missing_tables(warehouse, data_dir, USERS_LOAD_POLICY)[
            "app_users"
        ].count()
        == 5
    )
    loaded_files = list_data_files(warehouse.root)
    copies.load_missing_tables(warehouse, data_dir, USERS_LOAD_POLICY)
    assert list_data_files(warehouse.root) == loaded_files


def test_loads_custom_table_given_path_and_schema(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/tickets")
    policy = LoadPolicy((SourceTable("tickets", f"{tmp_path}/tickets", "id bigint"),))
    assert (
        copies.load_missing_tables(warehouse, "unused", policy)["tickets"].count() == 3
    )
    with pytest.raises(ValueError, match="needs a schema"):
        SourceTable("tickets")


def test_verification_does_not_reread_source(warehouse, data_dir, monkeypatch):
    source_path = Path(data_dir, "app_users.parquet")
    original_verify = copies._verify

    def corrupt_source_then_verify(*args):
        # Deliberately corrupt the source so that any further read of it fails.
        source_path.write_bytes(b"unreadable")
        original_verify(*args)

    monkeypatch.setattr(copies, "_verify", corrupt_source_then_verify)
    assert (
        copies.load_missing_tables(warehouse, data_dir, USERS_LOAD_POLICY)[
            "app_users"
        ].count()
        == 5
    )
    assert source_path.read_bytes() == b"unreadable"


@pytest.mark.parametrize(
    "ids", [[], [None, None, 1, 1]], ids=["empty", "nulls and repeats"]
)
def test_edge_case_sources_pass_verification_unchanged(warehouse, landing, ids):
    data_dir = landing(app_users=[{"user_id": user_id} for user_id in ids])
    stored_df = copies.load_missing_tables(warehouse, data_dir, USERS_LOAD_POLICY)[
        "app_users"
    ]
    assert collect_sorted_tuples(stored_df, "user_id", "name") == [
        (user_id, None) for user_id in ids
    ]
