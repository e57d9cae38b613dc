"""Entry points that start and return a streaming query over an input directory."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.plans.signups.scoring import choose_scorer
from riskloom.plans.signups.watchlists import DEFAULT_WATCHLISTS, Watchlists
from riskloom.sources import schemas
from riskloom.sources.landing import read_table
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming import activity, audit, quarantine, signups, totals, velocity
from riskloom.streaming.runtime import DEFAULT_SETTINGS, StreamSettings


def stream_activity_sync(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Stream activity logs into a table partitioned by day, with exactly-once semantics."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    activity_df = settings.read(spark, inbox, schemas.ACTIVITY_LOGS)
    return settings.start(
        activity.copy_activity(activity_df, warehouse), warehouse, "activity_sync"
    )


def stream_payment_velocity(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain a table of the users and 24-hour windows that breach the payment velocity limit."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    writer = velocity.monitor_velocity(
        settings.read(spark, inbox, schemas.PAYMENTS), warehouse
    )
    return settings.start(writer, warehouse, "payment_velocity")


def stream_signup_scores(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    lists: Watchlists = DEFAULT_WATCHLISTS,
    use_model: bool = False,
) -> StreamingQuery:
    """Score incoming signup requests, using rule-based scoring by default.

    If ``use_model`` is set, use the latest saved model as of stream startup.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    requests_df = settings.read(spark, inbox, signups.REQUEST_SCHEMA)
    writer = signups.decide_signups(
        requests_df, choose_scorer(warehouse, lists, use_model), warehouse
    )
    return settings.start(writer, warehouse, "signup_scores")


def stream_campaigns_upsert(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Upsert monthly campaign counts from incoming mailings."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    writer = totals.track_campaigns(
        settings.read(spark, inbox, schemas.MAILINGS), warehouse
    )
    return settings.start(writer, warehouse, "campaigns_upsert")


def stream_user_audit(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    buckets: int = 8,
) -> StreamingQuery:
    """Maintain the contact audit trail from the incoming change feed.

    A late version requires reading one bucket's history. The bucket count is fixed on the first run.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    versions_df = settings.read(spark, inbox, schemas.CONTACT_VERSIONS)
    writer = audit.track_changes(versions_df, warehouse, buckets)
    return settings.start(writer, warehouse, "user_audit")


def payments_quarantine_load(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    data_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    policy: quarantine.QuarantinePolicy = quarantine.DEFAULT_POLICY,
) -> StreamingQuery:
    """Deduplicate payments by transaction, storing invalid and superseded rows separately."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    payments_df = settings.read(spark, inbox, schemas.PAYMENTS)
    read_parent_table = partial(read_table, spark, data_dir)
    writer = quarantine.validate_payments(
        payments_df, read_parent_table, warehouse, policy
    )
    return settings.start(writer, warehouse, "payments_quarantine")


def stream_chargeback_alerts(
    spark: SparkSession,
    payments_inbox: str,
    chargebacks_inbox: str,
    warehouse_dir: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain daily chargeback rates and alerts from incoming payments and chargebacks."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    payments_df = settings.read(spark, payments_inbox, schemas.PAYMENTS)
    chargebacks_df = settings.read(spark, chargebacks_inbox, schemas.CHARGEBACKS)
    writer = totals.track_chargeback_rates(payments_df, chargebacks_df, warehouse)
    return settings.start(
        writer, warehouse, "chargeback_alerts", totals.DAILY_STATE_PARTITIONS
    )
