SELECT c.chargeback_id, transaction_id, c.customer_id, c.amount AS chargeback_amount,
    c.chargeback_date::DATE AS chargeback_day,
    strftime(c.chargeback_date, '%Y-%m') AS chargeback_year_month,
    strftime(c.chargeback_date, '%U')::INT AS chargeback_week,
    (chargeback_day - c.transaction_date::DATE)::INT AS days_to_chargeback,
    (c.resolution_date::DATE - chargeback_day)::INT AS days_to_resolution,
    c.reason_code, lower(c.reason_category) AS reason_category,
    lower(c.payment_method) AS payment_method, lower(c.plan) AS plan, lower(c.status) AS status,
    upper(c.currency) AS currency, upper(c.country) AS country,
    if(c.reason_category = 'fraud', 1, 0) AS is_fraud_chargeback, c.dispute_won,
    if(c.dispute_won IS NULL, if(c.dispute_filed, 'pending', 'not_disputed'),
        if(c.dispute_won, 'won', 'lost')) AS dispute_outcome,
    if(c.dispute_won, 0, c.amount)::DECIMAL(12, 2) AS net_chargeback_loss,
    if(c.dispute_won, c.amount, 0)::DECIMAL(12, 2) AS recovered_amount,
    p.device_type, p.country_risk_level, c.is_3ds, c.dispute_filed
FROM chargebacks c LEFT JOIN {{payments_staging}} p USING (transaction_id)
