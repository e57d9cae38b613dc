WITH summed AS (
    SELECT user_id, least(1, if(coalesce(user_agent, '') = '', 0.1, 0) + coalesce(list_sum([
        MAP {'disposable_email': 0.3, 'suspicious_form_speed': 0.2, 'inhuman_typing_speed': 0.2,
            'high_ip_velocity': 0.2, 'vpn_detected': 0.15, 'high_device_velocity': 0.15,
            'country_mismatch': 0.15, 'very_short_session': 0.1}[flag] FOR flag IN risk_flags
    ]), 0)) AS total
    FROM signups JOIN {{signup_risk_flags}} USING (user_id)
    ANTI JOIN {{signup_request_validation}} USING (user_id)
)
SELECT user_id, total::DOUBLE AS fraud_probability, (100 * total)::DOUBLE AS risk_score,
    CASE WHEN total < 0.2 THEN 'low' WHEN total < 0.5 THEN 'medium' WHEN total < 0.8 THEN 'high'
        ELSE 'critical' END AS risk_level,
    CASE WHEN total < 0.5 THEN 'approve' WHEN total < 0.8 THEN 'review' ELSE 'block' END
        AS decision,
    'mock' AS model_version
FROM summed
