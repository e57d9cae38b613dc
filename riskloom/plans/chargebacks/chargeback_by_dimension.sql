SELECT dimension, dimension_value, count(*) AS total_chargebacks,
    coalesce(sum(chargeback_amount), 0)::DECIMAL(22, 2) AS total_amount,
    coalesce(sum(net_chargeback_loss), 0)::DECIMAL(22, 2) AS net_loss,
    ((2000 * sum(is_fraud_chargeback) + count(*)) // (2 * count(*))) / 10 AS fraud_pct,
    ((2000 * count(*) FILTER (dispute_won) + count(*)) // (2 * count(*))) / 10
        AS dispute_win_rate_pct
FROM (
    SELECT *,
        unnest(['country', 'payment_method', 'plan', 'reason_category', '3ds_enabled',
            'risk_level']) AS dimension,
        unnest([country, payment_method, plan, reason_category, (is_3ds IS TRUE)::VARCHAR,
            country_risk_level]) AS dimension_value
    FROM {{chargeback_facts}}
)
GROUP BY dimension, dimension_value
