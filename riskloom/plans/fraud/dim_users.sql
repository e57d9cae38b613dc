SELECT user_id, u.account_status, u.is_verified, u.verification_level, u.signup_source,
    u.signup_country, u.created_at AS registered_at, u.last_login_at,
    s.account_age_days, s.total_transactions, s.total_amount, s.fraud_count, s.last_fraud_at,
    s.confirmed_fraud_count > 0 AS has_fraud_history,
    s.emulator_count > 0 AS uses_emulator,
    s.rooted_count > 0 AS uses_rooted,
    s.unique_countries > 5 AS multi_country_user,
    s.unique_devices > 10 AS multi_device_user,
    coalesce(u.created_at::DATE > DATE '2024-06-24', false) AS is_new_account,
    30 * has_fraud_history::INT + 20 * uses_emulator::INT + 15 * uses_rooted::INT
        + 10 * multi_country_user::INT + 10 * multi_device_user::INT
        + 15 * is_new_account::INT AS risk_score,
    CASE WHEN risk_score >= 50 THEN 'high' WHEN risk_score >= 25 THEN 'medium' ELSE 'low' END
        AS risk_tier,
    CASE
        WHEN has_fraud_history THEN 'fraudster'
        WHEN risk_score >= 50 THEN 'high_risk'
        WHEN is_new_account AND risk_score >= 25 THEN 'suspicious_new'
        WHEN s.total_transactions > 100 AND s.fraud_count = 0 THEN 'trusted'
        ELSE 'standard'
    END AS user_segment
FROM app_users u JOIN {{user_risk_signals}} s USING (user_id)
