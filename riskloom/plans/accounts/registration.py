"""Register signups as users while keeping user ids and email addresses unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.shaping import top_n_per_group
from riskloom.sources import schemas
from riskloom.sources.warehouse import Table, Warehouse


def users_table(warehouse: Warehouse) -> Table:
    return warehouse.table("app_users", schemas.APP_USERS)


def find_new_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Return signups whose id and email are both unregistered, keeping the earliest per email."""
    candidates = (
        signups.filter(F.col("email").isNotNull())
        .select("user_id", "email", F.col("signup_timestamp").alias("created_at"))
        .join(users, "user_id", "left_anti")
    )
    earliest = top_n_per_group(candidates, "email", 1, ["created_at", "user_id"]).drop(
        "position"
    )
    # Erased accounts all share one address, so deduplicate the emails before the join.
    existing_emails = users.select("email").distinct()
    return earliest.join(existing_emails, "email", "left_anti").withColumn(
        "account_status", F.lit("active")
    )


def register_users(users: Table, signups: DataFrame) -> DataFrame:
    """Append new users and return all users, flagging those ``inserted`` by this call."""
    # A DataFrame's file listing is fixed when it is created, so this is a pre-append snapshot.
    existing_users = users.read()
    users.append(find_new_users(existing_users, signups))
    return (
        users.read()
        .select("user_id", "email", "account_status", "created_at")
        .join(
            existing_users.select("user_id", F.lit(False).alias("inserted")),
            "user_id",
            "left",
        )
        .fillna(True, ["inserted"])
    )
