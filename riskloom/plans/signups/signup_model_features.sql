SELECT user_id, email_length, is_disposable_email, email_entropy, email_digit_ratio,
    email_special_char_count, has_numeric_suffix, is_common_email_provider,
    b.session_duration_seconds, b.pages_viewed, b.form_fill_time_seconds, b.mouse_movements,
    b.typing_speed_cpm, pages_per_minute, form_fill_speed, mouse_density, typing_speed_category,
    inhuman_typing_speed, low_engagement,
    c.is_vpn, is_bot_user_agent, is_mobile, has_empty_user_agent,
    coalesce(s.profile_completeness, 0.5) AS profile_completeness,
    (s.has_profile_photo IS TRUE)::INT AS has_profile_photo,
    coalesce(s.bio_length, 0) AS bio_length,
    signup_hour, signup_day_of_week, is_weekend, is_night_signup,
    country_mismatch, is_high_risk_country, c.ip_signup_count_24h, c.device_signup_count_24h,
    high_ip_velocity, high_device_velocity, velocity_score,
    email_risk_score, behavior_risk_score, device_risk_score, geo_risk_score,
    email_risk_score + behavior_risk_score + device_risk_score + geo_risk_score + velocity_score
        AS total_risk_score,
    s.is_fraud
FROM signups s
JOIN {{signup_email_features}} e USING (user_id)
JOIN {{signup_behavior_features}} b USING (user_id)
JOIN {{signup_context_features}} c USING (user_id)
