"""Tests for the jobs' scans and shuffles, which determine their cost on large tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.cli import discover_jobs
from riskloom.plans.accounts.audit import with_previous_version
from riskloom.plans.activity import jobs as activity
from riskloom.plans.chargebacks import jobs as chargebacks
from riskloom.plans.fraud import jobs as fraud
from riskloom.plans.fraud.velocity import add_velocity_features
from riskloom.plans.mailings import jobs as mailings
from riskloom.plans.quality import jobs as quality
from riskloom.plans.shops import jobs as shops
from riskloom.plans.signups import jobs as signups
from riskloom.plans.signups.features import signup_features
from riskloom.plans.sync import jobs as sync
from riskloom.sources.landing import read_table
from tests.support import largest_task_share, get_physical_plan

ROW_COUNT = 60_000


def steps(df, operator):
    return len(
        re.findall(rf"^\(\d+\) {operator}\b", get_physical_plan(df), re.MULTILINE)
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (activity.activity_daily_counts, "GreaterThanOrEqual(created_at,2024-06-01"),
        (mailings.sending_totals, "EqualTo(status,sent)"),
        (shops.top_shops_30d, "LessThan(created_at,2024-07-01"),
        (sync.backfill_dry_run, "LessThan(created_at,2024-01-31"),
        (sync.sync_stalled, "EqualTo(event_name,sync_checkpoint)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, sample_dir, job, pushed):
    assert pushed in get_physical_plan(job(spark, sample_dir))


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(signups.signup_email_features(spark, sample_dir))
    assert "ReadSchema: struct<user_id:bigint,email:string>" in plan


def test_signup_features_use_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(signup_features(read_table(spark, sample_dir, "signups")))
    assert "Exchange" not in plan and "Python" not in plan


def test_velocity_features_use_one_scan_one_shuffle_and_one_sort(spark, sample_dir):
    features_df = fraud.txn_velocity_features(spark, sample_dir)
    assert [
        steps(features_df, operator) for operator in ("Scan", "Exchange", "Sort")
    ] == [1, 1, 1]


def test_chargeback_by_dimension_scans_payments_once(spark, sample_dir):
    plan = get_physical_plan(chargebacks.chargeback_by_dimension(spark, sample_dir))
    assert plan.count("payments.parquet") == 1


def test_row_level_checks_share_one_scan_per_table(spark, sample_dir):
    assert steps(fraud.fraud_staging_tests(spark, sample_dir), "Scan") <= 8
    assert steps(quality.value_checks(spark, sample_dir), "Scan") == 4


def test_log_entry_json_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(sync.sync_day_state(spark, sample_dir)).count("from_json")
        == 1
    )


@pytest.mark.usefixtures("large_cluster")
@pytest.mark.parametrize(
    "hot_spacing", [60_000_000, 1, 0], ids=["steady", "burst", "one instant"]
)
def test_skewed_user_payments_are_distributed_across_tasks(spark, hot_spacing):
    row_id = F.col("id")
    is_hot_key = F.col("id") % 3 == 0
    microseconds = row_id * F.when(is_hot_key, hot_spacing).otherwise(60_000_000)
    payments_df = spark.range(ROW_COUNT, numPartitions=64).select(
        F.when(is_hot_key, -1).otherwise(row_id % 5_000).alias("user_id"),
        F.timestamp_micros(microseconds).cast("timestamp_ntz").alias("created_at"),
        row_id.cast("decimal(12,2)").alias("amount"),
    )
    assert largest_task_share(add_velocity_features(payments_df)) < 0.05


@pytest.mark.usefixtures("large_cluster")
def test_skewed_contact_versions_are_distributed_across_tasks(spark):
    row_id = F.col("id")
    string_columns = ("name", "email", "role", "updated_at", "updated_by")
    versions_df = spark.range(ROW_COUNT).select(
        (row_id * 10**9).alias("version_id"),
        F.when(row_id % 3 == 0, -1).otherwise(row_id % 5_000).alias("contact_id"),
        *[row_id.cast("string").alias(name) for name in string_columns],
    )
    assert largest_task_share(with_previous_version(versions_df)) < 0.05


@pytest.mark.parametrize(
    "job", ["lineage_impact", "shared_device_rings", "job_health_alerts"]
)
def test_job_retains_only_its_final_checkpoint(spark, odd_dir, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    discover_jobs()[job](spark, odd_dir)
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
