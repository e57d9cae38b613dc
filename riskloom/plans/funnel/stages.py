"""Funnel stage definitions, user progression and drop-off metrics."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import or_zero, percent_half_even
from riskloom.functions.rules import first_match, translate
from riskloom.operators.shaping import union_by_name
from riskloom.sources.literals import create_local_dataframe


class Stage(IntEnum):
    SIGNUP = 0
    SENT = 1
    OPENED = 2
    CLICKED = 3
    TRIAL = 4
    PAID = 5


# Report labels for each stage, as a funnel step and as a user's furthest stage.
STEP_NAMES = (
    "Signup",
    "Email Sent",
    "Email Opened",
    "Link Clicked",
    "Trial Started",
    "Paid Conversion",
)
FURTHEST_STAGE_NAMES = (
    "Signup Only",
    "Email Sent",
    "Opened",
    "Clicked",
    "Trial",
    "Paid",
)


def map_events_to_stages(events: DataFrame) -> DataFrame:
    """Return the ``user_id`` and ``stage_rank`` of each event that maps to a funnel stage.

    Opens and clicks count only for the welcome e-mail.
    """
    event_type = F.col("event_type")
    is_welcome = F.col("email_type") == "welcome"
    stage_rules = {
        Stage.SENT.value: event_type == "welcome_email_sent",
        Stage.OPENED.value: (event_type == "email_opened") & is_welcome,
        Stage.CLICKED.value: (event_type == "email_clicked") & is_welcome,
        Stage.TRIAL.value: event_type == "trial_started",
        Stage.PAID.value: event_type == "paid_conversion",
    }
    return events.select(
        "user_id", first_match(stage_rules).alias("stage_rank")
    ).dropna()


def with_furthest_stage(users: DataFrame, events: DataFrame) -> DataFrame:
    """Add each user's highest ``stage_rank`` and its name, whether or not they skipped stages."""
    furthest_stages = (
        map_events_to_stages(events)
        .groupBy("user_id")
        .agg(F.max("stage_rank").alias("stage_rank"))
    )
    return (
        users.join(furthest_stages, "user_id", "left")
        .fillna(Stage.SIGNUP.value, ["stage_rank"])
        .withColumn(
            "max_stage", translate("stage_rank", dict(enumerate(FURTHEST_STAGE_NAMES)))
        )
    )


def count_users_reaching(stage: Stage) -> Column:
    """Return an aggregate expression counting users whose furthest stage is ``stage`` or later."""
    return F.count_if(F.col("stage_rank") >= stage.value)


def compute_funnel_steps(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per stage with its user count, conversion rates and drop-off.

    Users are not counted at stages they skipped.
    """
    user_stages = union_by_name(
        [
            users.select("user_id", F.lit(Stage.SIGNUP.value).alias("stage_rank")),
            map_events_to_stages(events).distinct(),
            create_local_dataframe(
                users.sparkSession, [[stage.value] for stage in Stage], "stage_rank int"
            ),
        ]
    )
    stage_window = Window.orderBy("stage_rank")
    user_count = F.col("user_count")
    previous_count = F.lag(user_count).over(stage_window)
    drop_off_window = Window.orderBy(F.desc("drop_off"), "stage_no")
    return (
        user_stages.groupBy("stage_rank")
        .agg(F.count("user_id").alias("user_count"))
        .select(
            (F.col("stage_rank") + 1).alias("stage_no"),
            translate("stage_rank", dict(enumerate(STEP_NAMES))).alias("stage"),
            user_count,
            percent_half_even(user_count, F.first(user_count).over(stage_window)).alias(
                "rate_from_signup"
            ),
            percent_half_even(user_count, previous_count).alias("stage_rate"),
            or_zero(previous_count - user_count).alias("drop_off"),
            percent_half_even(previous_count - user_count, previous_count).alias(
                "drop_off_rate"
            ),
        )
        .withColumn(
            "is_biggest_drop",
            (F.row_number().over(drop_off_window) == 1) & (F.col("drop_off") > 0),
        )
    )
