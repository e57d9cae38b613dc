"""Fraud ring detection: groups of users connected directly or transitively by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.graphs import connected_components
from riskloom.operators.joins import lookup_join
from riskloom.sources.folders import materialize, scratch_folder


def detect_device_rings(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per ring member with the ring's user, device and confirmed fraudster counts.

    The ring ID is the ring's minimum user ID. Each device's users are linked to its minimum user ID
    (the anchor) rather than pairwise, so even a widely shared device adds only one edge per user.
    """
    with scratch_folder(payments.sparkSession, "rings") as scratch_dir:
        user_devices = materialize(
            payments.select("user_id", "device_id").dropna().distinct(), scratch_dir
        )
        return materialize(_build_rings(user_devices, labels, scratch_dir))


def _build_rings(
    user_devices: DataFrame, labels: DataFrame, scratch_dir: str
) -> DataFrame:
    anchors = user_devices.groupBy("device_id").agg(F.min("user_id").alias("anchor"))
    edges = lookup_join(user_devices, anchors, "device_id", "inner").select(
        "anchor", "user_id"
    )
    components = connected_components(edges.toDF("src", "dst"), parent=scratch_dir)
    members = components.withColumnRenamed("node", "user_id")

    # Attribute each device to its anchor user so that it is counted only once in its ring.
    device_counts = anchors.groupBy(F.col("anchor").alias("user_id")).agg(
        F.count("*").alias("devices")
    )
    fraud_flags = labels.groupBy("user_id").agg(
        F.bool_or("is_confirmed").alias("is_fraudster")
    )
    ring_stats = (
        members.join(device_counts, "user_id", "left")
        .join(fraud_flags, "user_id", "left")
        .groupBy("component")
        .agg(
            F.min("user_id").alias("ring_id"),
            F.count("*").alias("ring_users"),
            F.sum("devices").alias("ring_devices"),
            F.count_if("is_fraudster").alias("ring_fraud_users"),
        )
    )
    return lookup_join(members, ring_stats, "component", "inner").drop("component")
