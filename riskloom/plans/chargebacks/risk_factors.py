"""Relative chargeback risk by payment segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import percent, ratio
from riskloom.functions.rules import holds
from riskloom.operators.shaping import explode_dimensions, union_by_name


def compute_relative_risks(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Compute each segment's chargeback rate relative to all other rows, for four dimensions.

    Each table is grouped by its own columns, so no join is needed. Rows with a null dimension
    value are not reported as a segment, but count toward every segment's baseline.
    """
    dimensions = {
        "country": "country",
        "plan": "plan",
        "payment_method": "payment_method",
        "3ds_enabled": holds("is_3ds"),
    }
    tagged_payments = payments.withColumnRenamed("country_code", "country").withColumn(
        "is_lost", F.lit(False)
    )
    combined = union_by_name(
        [tagged_payments, chargebacks.withColumn("is_lost", F.lit(True))]
    )
    segments = (
        explode_dimensions(combined, dimensions, "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count_if(~F.col("is_lost")).alias("transaction_count"),
            F.count_if("is_lost").alias("chargeback_count"),
            F.count_if(F.col("reason_category") == "fraud").alias("fraud_chargebacks"),
        )
    )
    dimension_window = Window.partitionBy("dimension")

    def sum_other_segments(count_col: str) -> Column:
        return F.sum(count_col).over(dimension_window) - F.col(count_col)

    def relative_risk(count_col: str) -> Column:
        baseline_rate = ratio(
            sum_other_segments(count_col), sum_other_segments("transaction_count")
        )
        return ratio(ratio(count_col, "transaction_count"), baseline_rate)

    rates = {
        "chargeback_rate": percent("chargeback_count", "transaction_count"),
        "relative_risk": relative_risk("chargeback_count"),
        "fraud_relative_risk": relative_risk("fraud_chargebacks"),
    }
    rank = F.row_number().over(
        dimension_window.orderBy(F.desc("chargeback_count"), "segment")
    )
    return (
        segments.withColumns(rates)
        .dropna(subset="segment")
        .withColumn("position", rank)
    )
