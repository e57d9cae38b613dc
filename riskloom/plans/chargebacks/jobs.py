"""Entry points for the chargeback marts and the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.chargebacks import dashboard, marts
from riskloom.plans.chargebacks.risk_factors import compute_relative_risks
from riskloom.plans.chargebacks.scorecard import (
    DEFAULT_TARGETS,
    ScorecardTargets,
    build_monthly_scorecard,
)
from riskloom.plans.chargebacks.staging import (
    mark_charged_back,
    stage_chargebacks,
    stage_payments,
)
from riskloom.sources import schemas
from riskloom.sources.files import read_csv, write_csv
from riskloom.sources.landing import read_table
from riskloom.sources.warehouse import Warehouse

DAILY_METRICS_EXPORT = "exports/chargeback_daily_metrics"

_DASHBOARD_PAYMENT_COLUMNS = (
    "transaction_id",
    "created_at",
    "amount",
    "is_3ds",
    "country_code",
)


def chargeback_marts_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the three chargeback marts and return their control totals."""
    return marts.build_marts(
        *_read_and_stage_sources(spark, data_dir), Warehouse.open(spark, warehouse_dir)
    )


def payments_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged payments with a ``has_chargeback`` flag."""
    payments, chargebacks = _read_sources(spark, data_dir)
    return mark_charged_back(stage_payments(payments), chargebacks)


def fct_chargebacks(
    spark: SparkSession, data_dir: str, detailed: bool = False
) -> DataFrame:
    """Build the chargeback fact table with payment attributes, timing, losses and recoveries."""
    return marts.build_chargeback_facts(
        *_read_and_stage_sources(spark, data_dir), detailed
    )


def chargeback_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, chargebacks, disputes and losses by day, with rolling metrics."""
    payments, chargebacks = _read_and_stage_sources(spark, data_dir)
    return marts.build_daily_summary(
        payments, marts.build_weighted_facts(payments, chargebacks)
    )


def chargeback_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chargebacks by country, method, plan, reason, 3-D Secure and country risk."""
    return marts.build_dimension_breakdown(
        marts.build_weighted_facts(*_read_and_stage_sources(spark, data_dir))
    )


def chargeback_dashboard_refresh(
    spark: SparkSession,
    payments_csv: str,
    chargebacks_csv: str,
    warehouse_dir: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    whole_last_day: bool = False,
) -> DataFrame:
    """Rebuild every dashboard panel from CSV files and return the KPIs.

    The period defaults to the dates of the first and last chargeback. The files are parsed once,
    into staging tables that all panels read.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    raw_payments = read_csv(spark, payments_csv, schemas.PAYMENTS).select(
        *_DASHBOARD_PAYMENT_COLUMNS
    )
    raw_chargebacks = read_csv(spark, chargebacks_csv, schemas.CHARGEBACKS)
    with (
        warehouse.staged("payments", raw_payments) as payments,
        warehouse.staged("chargebacks", raw_chargebacks) as chargebacks,
    ):
        period = dashboard.Period(start_date, end_date, whole_last_day).completed_from(
            chargebacks
        )
        published_panels = warehouse.publish_all(
            dashboard.build_panels(payments, chargebacks, period)
        )
    return published_panels["dashboard_key_figures"]


def chargeback_daily_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the daily chargeback trend to CSV and read the export back."""
    trend = dashboard.compute_daily_trend(*_read_sources(spark, data_dir))
    path = Warehouse.open(spark, warehouse_dir).path(DAILY_METRICS_EXPORT)
    write_csv(trend, path)
    return read_csv(spark, path, trend.schema)


def chargeback_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of chargebacks by reason category and payment method."""
    return dashboard.compute_chargeback_distribution(
        read_table(spark, data_dir, "chargebacks")
    )


def chargeback_top_countries(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the countries with the highest chargeback rates."""
    return dashboard.get_riskiest_countries(*_read_sources(spark, data_dir), count)


def recent_chargebacks(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most recent chargebacks."""
    return dashboard.get_latest_chargebacks(
        read_table(spark, data_dir, "chargebacks"), count
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying customers per day and over the trailing 30 days."""
    return dashboard.estimate_distinct_customers(
        read_table(spark, data_dir, "payments")
    )


def chargeback_monthly_scorecard(
    spark: SparkSession, data_dir: str, targets: ScorecardTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Compute monthly chargeback, dispute win and 3-D Secure rates and list missed targets."""
    return build_monthly_scorecard(*_read_sources(spark, data_dir), targets)


def chargeback_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative chargeback risk by 3-D Secure, country, plan and payment method."""
    return compute_relative_risks(*_read_sources(spark, data_dir))


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "payments"), read_table(
        spark, data_dir, "chargebacks"
    )


def _read_and_stage_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    payments, chargebacks = _read_sources(spark, data_dir)
    return stage_payments(payments), stage_chargebacks(chargebacks)
