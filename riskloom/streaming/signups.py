"""Streaming validation and scoring of signup requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.clock import utc_now
from riskloom.functions.times import timestamp_literal
from riskloom.plans.signups.requests import validate_requests
from riskloom.plans.signups.scoring import Scorer
from riskloom.session import cached
from riskloom.sources import schemas
from riskloom.sources.files import CORRUPT_RECORD_COLUMN
from riskloom.sources.warehouse import Table, Warehouse
from riskloom.streaming.runtime import (
    batch_partitioned_table,
    overwrite_batch_partition,
)

REQUEST_SCHEMA = f"{schemas.SIGNUPS}, {CORRUPT_RECORD_COLUMN} string"
DECISIONS_SCHEMA = """
    user_id bigint, fraud_probability double, risk_level string, decision string,
    model_version string, risk_flags array<string>, scored_at timestamp_ntz
"""


def decisions_table(warehouse: Warehouse) -> Table:
    return batch_partitioned_table(warehouse, "signup_decisions_live", DECISIONS_SCHEMA)


def rejections_table(warehouse: Warehouse) -> Table:
    schema = f"{REQUEST_SCHEMA}, bad_fields array<string>"
    return batch_partitioned_table(warehouse, "signup_rejections_live", schema)


def decide_signups(
    requests_df: DataFrame, scorer: Scorer, warehouse: Warehouse
) -> DataStreamWriter:
    """Write one decision per valid request, and quarantine invalid requests with their errors."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df, invalid_df = validate_requests(batch_df)
            decisions_df = scorer(valid_df).withColumn(
                "scored_at", timestamp_literal(utc_now())
            )
            overwrite_batch_partition(
                decisions_table(warehouse), decisions_df, batch_id
            )
            overwrite_batch_partition(rejections_table(warehouse), invalid_df, batch_id)

    return requests_df.writeStream.foreachBatch(process_batch)
