"""Validation rules and default values for signup requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import all_matches, holds
from riskloom.sources.files import CORRUPT_RECORD_COLUMN

# Default values for optional fields.
DEFAULTS = {
    "user_agent": "",
    "session_duration_seconds": 60,
    "pages_viewed": 2,
    "form_fill_time_seconds": 60,
    "mouse_movements": 100,
    "typing_speed_cpm": 200,
    "screen_resolution": "1920x1080",
    "timezone_offset": 0,
    "is_vpn": False,
    "referral_source": "direct",
    "profile_completeness": 0.5,
    "has_profile_photo": False,
    "bio_length": 0,
    "claimed_country": "US",
    "ip_country": "US",
    "ip_signup_count_24h": 0,
    "device_signup_count_24h": 0,
}

NON_NEGATIVE_FIELDS = (
    "session_duration_seconds",
    "pages_viewed",
    "form_fill_time_seconds",
    "mouse_movements",
    "typing_speed_cpm",
    "bio_length",
    "ip_signup_count_24h",
    "device_signup_count_24h",
)


def with_defaults(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in DEFAULTS.items()}
    )


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``requests`` into accepted rows, with defaults applied, and rejected rows.

    Rejected rows keep their original values and list the invalid fields in ``bad_fields``.
    """
    violations = {
        "email": ~holds(F.col("email").contains("@")),
        "ip_address": F.col("ip_address").isNull(),
        # Spark sorts NaN above every number, so it is out of range too.
        "profile_completeness": ~F.col("profile_completeness").between(0, 1),
        **{name: F.col(name) < 0 for name in NON_NEGATIVE_FIELDS},
    }
    if CORRUPT_RECORD_COLUMN in requests.columns:
        violations[CORRUPT_RECORD_COLUMN] = F.col(CORRUPT_RECORD_COLUMN).isNotNull()
    is_invalid = F.greatest(*violations.values())
    accepted = with_defaults(requests.filter(~is_invalid).drop(CORRUPT_RECORD_COLUMN))
    rejected = (
        requests.filter(is_invalid)
        .withColumn(
            "bad_fields",
            all_matches({name: violations[name] for name in sorted(violations)}),
        )
        .withColumn("error_count", F.size("bad_fields"))
    )
    return accepted, rejected
