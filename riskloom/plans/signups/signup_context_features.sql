WITH measured AS (
    SELECT user_id, (is_vpn IS TRUE)::INT AS is_vpn,
        regexp_matches(lower(coalesce(user_agent, '')),
            'bot|crawler|spider|scraper|python-requests|curl|wget|selenium|headless|phantom'
        )::INT AS is_bot_user_agent,
        regexp_matches(lower(coalesce(user_agent, '')), 'iphone|android|mobile')::INT AS is_mobile,
        (coalesce(user_agent, '') = '')::INT AS has_empty_user_agent,
        hour(signup_timestamp)::INT AS signup_hour,
        (isodow(signup_timestamp) - 1)::INT AS signup_day_of_week,
        (signup_day_of_week IN (5, 6))::INT AS is_weekend,
        (signup_hour BETWEEN 1 AND 5)::INT AS is_night_signup,
        (coalesce(claimed_country, 'US') <> coalesce(ip_country, 'US'))::INT AS country_mismatch,
        if(ip_country IN ('NG', 'PK', 'BD', 'VN', 'ID', 'GH', 'KE'), 1, 0) AS is_high_risk_country,
        coalesce(ip_signup_count_24h, 0) AS ip_signup_count_24h,
        coalesce(device_signup_count_24h, 0) AS device_signup_count_24h
    FROM signups
)
SELECT *, (ip_signup_count_24h > 3)::INT AS high_ip_velocity,
    (device_signup_count_24h > 2)::INT AS high_device_velocity,
    ip_signup_count_24h + 2 * device_signup_count_24h::BIGINT AS velocity_score,
    2 * is_vpn + 3 * is_bot_user_agent + 2 * has_empty_user_agent AS device_risk_score,
    2 * country_mismatch + is_high_risk_country AS geo_risk_score
FROM measured
