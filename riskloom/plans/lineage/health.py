"""Job health metrics and alerts derived from logged runs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import first_match
from riskloom.operators.joins import lookup_join
from riskloom.sources.folders import materialize, scratch_folder

# Number of consecutive failures that triggers escalation to the on-call engineer.
ESCALATION_FAILURE_THRESHOLD = 2


def compute_job_health(runs: DataFrame, time_limit: timedelta) -> DataFrame:
    """Return one row per job with its failed and slow run counts, latest run and alert level.

    ``alert`` is ``escalate`` for consecutive failures, ``failure`` for a single one, ``slow`` if
    the latest run exceeded ``time_limit``, and ``none`` otherwise. Only a ``success`` status resets
    the failure streak. Runs with a null ``job_name`` or ``started_at`` are dropped.
    """
    run_results = runs.select(
        "job_name", "run_id", "status", "started_at", "duration_seconds"
    )
    with scratch_folder(runs.sparkSession, "runs") as scratch_dir:
        # Materialize so that the journal is parsed only once.
        valid_runs = materialize(
            run_results.dropna(subset=["job_name", "started_at"]), scratch_dir
        )
        return materialize(_aggregate_job_health(valid_runs, time_limit))


def _aggregate_job_health(runs: DataFrame, time_limit: timedelta) -> DataFrame:
    sort_key = F.struct("started_at", "run_id")
    duration_seconds = F.col("duration_seconds")
    is_failure = F.col("status") == "failed"
    is_success = F.col("status") == "success"
    last_successes = (
        runs.filter(is_success)
        .groupBy("job_name")
        .agg(F.max(sort_key).alias("last_good"))
    )
    is_after_last_success = F.col("last_good").isNull() | (
        sort_key > F.col("last_good")
    )
    failure_streak = F.col("failure_streak")
    alert_rules = {
        "escalate": failure_streak >= ESCALATION_FAILURE_THRESHOLD,
        "failure": failure_streak > 0,
        "slow": F.col("last_duration_seconds") > time_limit.total_seconds(),
    }
    return (
        lookup_join(runs, last_successes, "job_name")
        .groupBy("job_name")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(is_failure).alias("failed_runs"),
            F.count_if(duration_seconds > time_limit.total_seconds()).alias(
                "slow_runs"
            ),
            F.count_if(is_failure & is_after_last_success).alias("failure_streak"),
            F.max("started_at").alias("last_started_at"),
            F.max_by(duration_seconds, sort_key).alias("last_duration_seconds"),
        )
        .withColumn("alert", first_match(alert_rules, "none"))
    )
