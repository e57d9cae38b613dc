SELECT l.* EXCLUDE (detected_at, confirmed_at), l.detected_at, l.confirmed_at,
    p.amount AS transaction_amount, p.currency, p.payment_method, p.country_code,
    p.created_at AS transaction_at,
    u.account_status, u.is_verified, u.signup_source, u.created_at AS user_registered_at,
    date_sub('hour', p.created_at, l.detected_at) AS detection_latency_hours,
    (p.created_at::DATE - u.created_at::DATE)::INT AS account_age_at_fraud,
    l.detected_at::DATE AS detected_date,
    month(l.detected_at)::INT AS detected_month,
    year(l.detected_at)::INT AS detected_year
FROM fraud_labels l
LEFT JOIN payments p ON p.transaction_id = l.transaction_id
LEFT JOIN app_users u ON u.user_id = l.user_id
