SELECT v.* EXCLUDE (user_avg_amount, day_of_week),
    u.risk_score AS user_risk_score, u.has_fraud_history, u.is_new_account,
    l.fraud_event_id IS NOT NULL AS is_fraud, l.fraud_type, l.fraud_source,
    l.confidence_score AS fraud_confidence,
    u.risk_score + 15 * high_velocity_1h::INT + 10 * high_velocity_24h::INT
        + 20 * unusual_amount::INT + 5 * is_night_transaction::INT AS transaction_risk_score,
    CASE
        WHEN u.risk_score + 15 * high_velocity_1h::INT + 20 * unusual_amount::INT >= 50 THEN 'high'
        WHEN u.risk_score + 15 * high_velocity_1h::INT + 20 * unusual_amount::INT >= 25 THEN 'medium'
        ELSE 'low'
    END AS risk_tier
FROM {{txn_velocity_features}} v
LEFT JOIN {{dim_users}} u ON u.user_id = v.user_id
LEFT JOIN fraud_labels l ON l.transaction_id = v.transaction_id
