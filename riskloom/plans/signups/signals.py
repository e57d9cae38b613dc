"""Risk signal expressions shared by features, rule-based scoring and explanations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import email_domain
from riskloom.plans.signups.watchlists import Watchlists

# 24-hour signup counts above these thresholds are flagged as suspicious.
MAX_SIGNUPS_PER_IP = 3
MAX_SIGNUPS_PER_DEVICE = 2


def is_disposable_email(lists: Watchlists) -> Column:
    return email_domain("email").isin(*lists.disposable_domains)


def has_country_mismatch() -> Column:
    return F.col("claimed_country") != F.col("ip_country")


def session_flags() -> dict[str, Column]:
    return {
        "suspicious_form_speed": F.col("form_fill_time_seconds") < 10,
        "inhuman_typing_speed": F.col("typing_speed_cpm") > 600,
        "very_short_session": F.col("session_duration_seconds") < 30,
    }


def reported_signup_counts() -> tuple[Column, Column]:
    """Return the caller-reported 24-hour signup counts for the IP address and the device."""
    return F.col("ip_signup_count_24h"), F.col("device_signup_count_24h")


def velocity_flags(ip_signups: Column, device_signups: Column) -> dict[str, Column]:
    return {
        "high_ip_velocity": ip_signups > MAX_SIGNUPS_PER_IP,
        "high_device_velocity": device_signups > MAX_SIGNUPS_PER_DEVICE,
    }


def velocity_score(ip_signups: Column, device_signups: Column) -> Column:
    """Sum the signup counts, weighting devices double because legitimate users often share IPs."""
    return ip_signups.cast("bigint") + 2 * device_signups.cast("bigint")


def risk_flags(lists: Watchlists) -> dict[str, Column]:
    """Return each risk flag's condition, in reporting order. Defaults must already be applied."""
    user_agent = F.col("user_agent")
    return {
        "disposable_email": is_disposable_email(lists),
        **session_flags(),
        "vpn_detected": F.col("is_vpn"),
        "suspicious_user_agent": (user_agent == "")
        | F.lower(user_agent).contains("bot"),
        "country_mismatch": has_country_mismatch(),
        **velocity_flags(*reported_signup_counts()),
    }
