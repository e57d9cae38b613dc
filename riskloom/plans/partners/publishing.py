"""Build and publish the partner table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import or_zero, percent_half_even
from riskloom.functions.times import timestamp_literal
from riskloom.plans.partners.details import (
    AMOUNT_FIELDS,
    COUNT_FIELDS,
    ExchangeRates,
    parse_partner_metrics,
)
from riskloom.plans.partners.listings import get_first_listings
from riskloom.sources.warehouse import Table, Warehouse

PARTNERS_SCHEMA = """
    partner_id string, extraction_date timestamp_ntz, name string, email string, status string,
    joining_date timestamp_ntz, country string, website string, signups bigint, customers bigint,
    revenue_usd double, commissions_paid_usd double, commissions_pending_usd double,
    conversion_rate double
"""


def partners_table(warehouse: Warehouse) -> Table:
    return warehouse.table("partners", PARTNERS_SCHEMA)


def join_partner_metrics(
    responses: DataFrame, rates: ExchangeRates, now: datetime
) -> DataFrame:
    """Left join listed partners to their metrics, defaulting to 0 if the API returned no details."""
    has_details = F.col("rate_found").isNotNull()
    metrics = {
        name: F.when(has_details, F.col(name)).otherwise(0)
        for name in COUNT_FIELDS | AMOUNT_FIELDS
    }
    rate = F.when(
        F.col("signups") > 0, percent_half_even(or_zero("customers"), "signups")
    )
    return (
        get_first_listings(responses)
        .join(parse_partner_metrics(responses, rates), "partner_id", "left")
        .withColumns(
            metrics
            | {
                "conversion_rate": or_zero(rate),
                "extraction_date": timestamp_literal(now),
            }
        )
    )


def publish_partners(partners: DataFrame, warehouse: Warehouse) -> None:
    """Write the extract to a staging directory, then atomically replace the published table.

    Even if the job is interrupted, readers see a complete snapshot, either old or new. On completion,
    the old snapshot and the staging directory are removed.
    """
    partners_table(warehouse).replace(partners)
