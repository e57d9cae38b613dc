SELECT user_id,
    list_sort([name FOR name IN [
        if(email IS NULL OR NOT contains(email, '@'), 'email', NULL),
        if(ip_address IS NULL, 'ip_address', NULL),
        if(session_duration_seconds < 0, 'session_duration_seconds', NULL),
        if(pages_viewed < 0, 'pages_viewed', NULL),
        if(form_fill_time_seconds < 0, 'form_fill_time_seconds', NULL),
        if(mouse_movements < 0, 'mouse_movements', NULL),
        if(typing_speed_cpm < 0, 'typing_speed_cpm', NULL),
        if(bio_length < 0, 'bio_length', NULL),
        if(ip_signup_count_24h < 0, 'ip_signup_count_24h', NULL),
        if(device_signup_count_24h < 0, 'device_signup_count_24h', NULL),
        if(profile_completeness < 0 OR profile_completeness > 1 OR isnan(profile_completeness),
            'profile_completeness', NULL)
    ] IF name IS NOT NULL]) AS bad_fields,
    len(bad_fields)::INT AS error_count
FROM signups
WHERE error_count > 0
