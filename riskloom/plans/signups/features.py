"""The model's 41 features. All are row-level transformations, so none requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.functions.rules import indicator, weighted_sum
from riskloom.functions.times import day_of
from riskloom.plans.signups import signals
from riskloom.plans.signups.requests import with_defaults
from riskloom.plans.signups.watchlists import DEFAULT_WATCHLISTS, Watchlists

_SESSION_INPUTS = (
    "session_duration_seconds",
    "pages_viewed",
    "form_fill_time_seconds",
    "mouse_movements",
    "typing_speed_cpm",
)
_DEVICE_FEATURES = ("is_vpn", "is_bot_user_agent", "is_mobile", "has_empty_user_agent")
_TIME_FEATURES = ("signup_hour", "signup_day_of_week", "is_weekend", "is_night_signup")
_GEO_FEATURES = ("country_mismatch", "is_high_risk_country")
_VELOCITY_FEATURES = (
    "ip_signup_count_24h",
    "device_signup_count_24h",
    "high_ip_velocity",
    "high_device_velocity",
    "velocity_score",
)

# Feature columns in the order used for exports and model input.
MODEL_FEATURES = (
    "email_length",
    "is_disposable_email",
    "email_entropy",
    "email_digit_ratio",
    "email_special_char_count",
    "has_numeric_suffix",
    "is_common_email_provider",
    *_SESSION_INPUTS,
    "pages_per_minute",
    "form_fill_speed",
    "mouse_density",
    "typing_speed_category",
    "inhuman_typing_speed",
    "low_engagement",
    *_DEVICE_FEATURES,
    "profile_completeness",
    "has_profile_photo",
    "bio_length",
    *_TIME_FEATURES,
    *_GEO_FEATURES,
    *_VELOCITY_FEATURES,
    "email_risk_score",
    "behavior_risk_score",
    "device_risk_score",
    "geo_risk_score",
    "total_risk_score",
)

# Feature groups for analyst-facing output, with numeric features before flags.
EMAIL_FEATURES = (
    "email_length",
    "email_entropy",
    "email_digit_ratio",
    "email_special_char_count",
    "has_numeric_suffix",
    "is_disposable_email",
    "is_common_email_provider",
    "email_risk_score",
)
BEHAVIOR_FEATURES = (
    *_SESSION_INPUTS,
    "pages_per_minute",
    "mouse_density",
    "typing_speed_category",
    "form_fill_speed",
    "inhuman_typing_speed",
    "low_engagement",
    "behavior_risk_score",
)
CONTEXT_FEATURES = (
    *_DEVICE_FEATURES,
    *_TIME_FEATURES,
    *_GEO_FEATURES,
    *_VELOCITY_FEATURES,
    "device_risk_score",
    "geo_risk_score",
)

# Feature weights for each composite risk score.
RISK_WEIGHTS = {
    "email_risk_score": {
        "is_disposable_email": 3,
        "email_entropy": 0.5,
        "email_digit_ratio": 2,
        "is_rare_email_provider": 1,
    },
    "behavior_risk_score": {
        "form_fill_speed": 2,
        "inhuman_typing_speed": 3,
        "low_engagement": 2,
    },
    "device_risk_score": {
        "is_vpn": 2,
        "is_bot_user_agent": 3,
        "has_empty_user_agent": 2,
    },
    "geo_risk_score": {"country_mismatch": 2, "is_high_risk_country": 1},
}

# Added to durations so a zero-length session yields a high rate instead of dividing by zero.
_SMOOTHING = 0.01

# Width, in characters per minute, of the first three typing speed buckets; the fourth is unbounded.
_SPEED_BAND_WIDTH = 200


def signup_features(
    signups: DataFrame, lists: Watchlists = DEFAULT_WATCHLISTS
) -> DataFrame:
    """Add all features to ``signups``. Input columns used as features are converted to numeric."""
    return (
        with_defaults(signups)
        .transform(email_features, lists)
        .transform(behavior_features)
        .transform(context_features, lists)
        .withColumn("has_profile_photo", indicator("has_profile_photo"))
        .withColumn(
            "total_risk_score", sum(map(F.col, (*RISK_WEIGHTS, "velocity_score")))
        )
    )


def email_features(
    signups: DataFrame, lists: Watchlists = DEFAULT_WATCHLISTS
) -> DataFrame:
    """Add ``EMAIL_FEATURES``. A null email is treated as an empty string."""
    is_common_provider = indicator(
        text.email_domain("email").isin(*lists.common_domains)
    )
    feature_exprs = {
        "email_length": F.length("_local_part"),
        "email_entropy": text.entropy_bits("_local_part"),
        "email_digit_ratio": text.digit_share("_local_part"),
        "email_special_char_count": text.symbol_count("_local_part"),
        "has_numeric_suffix": indicator(text.ends_with_digit("_local_part")),
        "is_disposable_email": indicator(signals.is_disposable_email(lists)),
        "is_common_email_provider": is_common_provider,
        "is_rare_email_provider": 1 - is_common_provider,
    }
    parsed = signups.withColumn(
        "_local_part", text.email_local_part(F.coalesce("email", F.lit("")))
    )
    scored = _with_scores(parsed.withColumns(feature_exprs), "email_risk_score")
    return scored.drop("_local_part", "is_rare_email_provider")


def behavior_features(signups: DataFrame) -> DataFrame:
    """Add ``BEHAVIOR_FEATURES``. Defaults must already be applied to ``signups``."""
    flags = signals.session_flags()
    duration_seconds, pages, _, mouse_movements, typing_speed = map(
        F.col, _SESSION_INPUTS
    )
    speed_bucket = F.least(F.ceil(typing_speed / _SPEED_BAND_WIDTH) - 1, F.lit(3))
    feature_exprs = {
        "pages_per_minute": pages / (duration_seconds / 60 + _SMOOTHING),
        "mouse_density": mouse_movements / (duration_seconds + _SMOOTHING),
        "typing_speed_category": F.when(typing_speed > 0, speed_bucket).cast("int"),
        "form_fill_speed": indicator(flags["suspicious_form_speed"]),
        "inhuman_typing_speed": indicator(flags["inhuman_typing_speed"]),
        "low_engagement": indicator(
            flags["very_short_session"] | (pages < 2) | (mouse_movements < 50)
        ),
    }
    return _with_scores(signups.withColumns(feature_exprs), "behavior_risk_score")


def context_features(
    signups: DataFrame, lists: Watchlists = DEFAULT_WATCHLISTS
) -> DataFrame:
    """Add ``CONTEXT_FEATURES``. Defaults must already be applied to ``signups``."""
    hour = F.hour("signup_timestamp")
    weekday = F.weekday(day_of("signup_timestamp"))
    signup_counts = signals.reported_signup_counts()
    flags = {
        "is_vpn": F.col("is_vpn"),
        "is_bot_user_agent": text.contains_any("_agent", lists.bot_agents),
        "is_mobile": text.contains_any("_agent", lists.mobile_agents),
        "has_empty_user_agent": F.col("_agent") == "",
        "is_weekend": weekday >= 5,
        "is_night_signup": hour.between(1, 5),
        "country_mismatch": signals.has_country_mismatch(),
        "is_high_risk_country": F.col("ip_country").isin(*lists.high_risk_countries),
        **signals.velocity_flags(*signup_counts),
    }
    feature_exprs = {name: indicator(flag) for name, flag in flags.items()} | {
        "signup_hour": hour,
        "signup_day_of_week": weekday,
        "velocity_score": signals.velocity_score(*signup_counts),
    }
    features = signups.withColumn("_agent", F.lower("user_agent")).withColumns(
        feature_exprs
    )
    return _with_scores(features, "device_risk_score", "geo_risk_score").drop("_agent")


def _with_scores(features: DataFrame, *score_names: str) -> DataFrame:
    return features.withColumns(
        {name: weighted_sum(RISK_WEIGHTS[name]) for name in score_names}
    )
