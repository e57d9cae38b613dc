SELECT user_id,
    [flag FOR flag IN [
        if(split_part(email, '@', 2)
            IN ('fleetbox.example', 'oncemail.example', 'voidpost.example'),
            'disposable_email', NULL),
        if(form_fill_time_seconds < 10, 'suspicious_form_speed', NULL),
        if(typing_speed_cpm > 600, 'inhuman_typing_speed', NULL),
        if(session_duration_seconds < 30, 'very_short_session', NULL),
        if(is_vpn, 'vpn_detected', NULL),
        if(coalesce(user_agent, '') = '' OR user_agent ILIKE '%bot%',
            'suspicious_user_agent', NULL),
        if(coalesce(claimed_country, 'US') <> coalesce(ip_country, 'US'), 'country_mismatch', NULL),
        if(ip_signup_count_24h > 3, 'high_ip_velocity', NULL),
        if(device_signup_count_24h > 2, 'high_device_velocity', NULL)
    ] IF flag IS NOT NULL] AS risk_flags,
    if(email LIKE '%fleetbox%' OR email LIKE '%oncemail%', 0.8, 0)::DOUBLE AS email_risk,
    (if(form_fill_time_seconds < 10, 0.3, 0) + if(typing_speed_cpm > 600, 0.4, 0))::DOUBLE
        AS behavior_risk,
    if(is_vpn, 0.3, 0)::DOUBLE AS device_risk,
    if(list_contains(risk_flags, 'country_mismatch'), 0.4, 0)::DOUBLE AS geo_risk,
    least(1, 0.2 * coalesce(ip_signup_count_24h, 0)
        + 0.3 * coalesce(device_signup_count_24h, 0))::DOUBLE AS velocity_risk
FROM signups
