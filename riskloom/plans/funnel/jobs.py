"""Entry points for the funnel analysis."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.funnel import conversion, revenue
from riskloom.plans.funnel.report import publish_report
from riskloom.plans.funnel.stages import compute_funnel_steps, with_furthest_stage
from riskloom.sources import schemas
from riskloom.sources.files import read_csv
from riskloom.sources.landing import read_table
from riskloom.sources.warehouse import Warehouse


def email_funnel_report(
    spark: SparkSession,
    users_csv: str,
    events_csv: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build and publish all funnel tables from CSV files and return the single-row summary."""
    users = read_csv(spark, users_csv, schemas.APP_USERS)
    events = read_csv(spark, events_csv, schemas.FUNNEL_EVENTS)
    return publish_report(users, events, Warehouse.open(spark, warehouse_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and drop-off for each stage, flagging the largest drop-off."""
    return compute_funnel_steps(*_read_sources(spark, data_dir))


def user_furthest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furthest funnel stage reached by each user."""
    return _read_users_with_furthest_stage(spark, data_dir).select(
        "user_id", "stage_rank", "max_stage"
    )


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates by signup month."""
    return conversion.compute_cohort_conversion(
        _read_users_with_furthest_stage(spark, data_dir)
    )


def ab_variant_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates by A/B variant of the welcome e-mail."""
    return conversion.compute_variant_conversion(
        _read_users_with_furthest_stage(spark, data_dir)
    )


def ab_significance(
    spark: SparkSession, data_dir: str, control: str = "control"
) -> DataFrame:
    """Test whether each variant's click rate differs significantly from the control group's."""
    return conversion.compute_click_significance(
        _read_users_with_furthest_stage(spark, data_dir), control
    )


def funnel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked conversion rates by traffic source, device and country."""
    return conversion.segments(_read_users_with_furthest_stage(spark, data_dir))


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, revenue and revenue share for each plan."""
    return revenue.compute_revenue_by_plan(read_table(spark, data_dir, "funnel_events"))


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per signup by traffic source."""
    return revenue.compute_revenue_by_source(*_read_sources(spark, data_dir))


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "app_users"), read_table(
        spark, data_dir, "funnel_events"
    )


def _read_users_with_furthest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_furthest_stage(*_read_sources(spark, data_dir))
