SELECT p.transaction_id, p.user_id AS customer_id, p.amount,
    p.created_at::DATE AS transaction_day,
    hour(p.created_at)::INT AS transaction_hour,
    (dayofweek(p.created_at) + 1)::INT AS transaction_day_of_week,
    month(p.created_at)::INT AS transaction_month,
    upper(p.currency) AS currency, upper(p.country_code) AS country_code,
    lower(p.plan) AS plan_name, lower(p.payment_method) AS payment_method,
    lower(p.device_type) AS device_type,
    p.is_3ds IS TRUE AS is_3ds_enabled, p.is_recurring IS TRUE AS is_recurring,
    EXISTS (FROM chargebacks c WHERE c.transaction_id = p.transaction_id) AS has_chargeback,
    if(p.country_code IN ('NG', 'PK', 'RU'), 'high',
        if(p.country_code IN ('BR', 'IN'), 'medium', 'low')) AS country_risk_level
FROM payments p
