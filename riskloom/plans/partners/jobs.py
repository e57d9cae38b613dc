"""Entry points for the affiliate partner jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.clock import DEFAULT_AS_OF
from riskloom.plans.partners.details import (
    COUNT_FIELDS,
    DEFAULT_RATES,
    ExchangeRates,
    parse_partner_metrics,
)
from riskloom.plans.partners.listings import get_first_listings
from riskloom.plans.partners.publishing import (
    join_partner_metrics,
    partners_table,
    publish_partners,
)
from riskloom.sources.landing import read_table
from riskloom.sources.warehouse import Warehouse


def partner_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    rates: ExchangeRates = DEFAULT_RATES,
) -> DataFrame:
    """Publish the partner table from the latest extract and return it."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    publish_partners(
        join_partner_metrics(_read_responses(spark, data_dir), rates, as_of), warehouse
    )
    return partners_table(warehouse).read()


def partner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listing of each partner."""
    return get_first_listings(_read_responses(spark, data_dir))


def partner_amounts_usd(
    spark: SparkSession, data_dir: str, rates: ExchangeRates = DEFAULT_RATES
) -> DataFrame:
    """Return each partner's revenue and commissions in US dollars."""
    return parse_partner_metrics(_read_responses(spark, data_dir), rates).drop(
        *COUNT_FIELDS
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "partner_responses")
