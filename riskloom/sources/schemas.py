"""Explicit schemas for the landing tables. Readers never use schema inference."""

# Column metadata key that marks PII. Tagged columns are stored normally but never printed.
PERSONAL = "personal"

PAYMENTS = """
    transaction_id bigint, user_id bigint, device_id bigint, shop_id bigint, account_id bigint,
    amount decimal(12,2), currency string, transaction_type string, payment_method string,
    plan string, status string, is_successful boolean, is_3ds boolean, is_recurring boolean,
    device_type string, ip_address string, country_code string, city string,
    created_at timestamp_ntz, processed_at timestamp_ntz, _loaded_at timestamp_ntz
"""

APP_USERS = """
    user_id bigint, name string, email string, phone_hash string, account_status string,
    is_verified boolean, verification_level string, signup_source string, signup_country string,
    signup_device_type string, ab_variant string, engagement_score double,
    created_at timestamp_ntz, last_login_at timestamp_ntz, anonymized_at timestamp_ntz
"""

DEVICES = """
    device_id bigint, user_id bigint, device_type string, os_name string, os_version string,
    browser_name string, browser_version string, device_fingerprint string, is_emulator boolean,
    is_rooted boolean, timezone string, language string,
    first_seen_at timestamp_ntz, last_seen_at timestamp_ntz
"""

FRAUD_LABELS = """
    fraud_event_id bigint, transaction_id bigint, user_id bigint, fraud_type string,
    fraud_source string, confidence_score double, is_confirmed boolean, reviewed_by string,
    detected_at timestamp_ntz, confirmed_at timestamp_ntz, notes string
"""

CHARGEBACKS = """
    chargeback_id string, transaction_id bigint, customer_id bigint,
    transaction_date timestamp_ntz, chargeback_date timestamp_ntz, amount decimal(12,2),
    currency string, reason_code string, reason_category string, reason_description string,
    payment_method string, country string, plan string, is_3ds boolean, is_recurring boolean,
    dispute_filed boolean, dispute_won boolean, resolution_date timestamp_ntz, status string
"""

SIGNUPS = """
    user_id bigint, signup_timestamp timestamp_ntz, email string, ip_address string,
    device_fingerprint string, user_agent string, session_duration_seconds int, pages_viewed int,
    form_fill_time_seconds int, mouse_movements int, typing_speed_cpm int,
    screen_resolution string, timezone_offset int, is_vpn boolean, referral_source string,
    profile_completeness double, has_profile_photo boolean, bio_length int,
    claimed_country string, ip_country string, ip_signup_count_24h int,
    device_signup_count_24h int, is_fraud boolean
"""

FUNNEL_EVENTS = """
    user_id bigint, event_type string, event_time timestamp_ntz, email_type string, plan string,
    revenue decimal(12,2)
"""

ACTIVITY_LOGS = """
    id bigint, user_id bigint, event_name string, event_type string, entity_id bigint,
    entity_type string, properties string, session_id string,
    created_at timestamp_ntz, updated_at timestamp_ntz
"""

SHOPS = """
    id bigint, account_id bigint, platform string, enabled boolean,
    deleted_at timestamp_ntz, created_at timestamp_ntz
"""

MAILINGS = """
    id bigint, account_id bigint, type string, name string, status string,
    created_at timestamp_ntz, updated_at timestamp_ntz
"""

PARTNER_RESPONSES = """
    response_id bigint, page bigint, partner_id string, fetched_at timestamp_ntz, body string
"""

CONTACT_VERSIONS = """
    version_id bigint, contact_id bigint, account_id bigint, name string, email string,
    phone string, address string, role string, updated_at timestamp_ntz, updated_by string
"""

LANDING_SCHEMAS = {
    "payments": PAYMENTS,
    "app_users": APP_USERS,
    "devices": DEVICES,
    "fraud_labels": FRAUD_LABELS,
    "chargebacks": CHARGEBACKS,
    "signups": SIGNUPS,
    "funnel_events": FUNNEL_EVENTS,
    "activity_logs": ACTIVITY_LOGS,
    "shops": SHOPS,
    "mailings": MAILINGS,
    "partner_responses": PARTNER_RESPONSES,
    "contact_versions": CONTACT_VERSIONS,
}
