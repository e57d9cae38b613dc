SELECT p.created_at::DATE AS day, u.signup_country AS user_country,
    if(amount > 1000, 'high_value', if(amount > 100, 'medium_value', 'low_value')) AS value_tier,
    count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
    avg(amount) AS avg_amount
FROM payments p LEFT JOIN app_users u USING (user_id)
WHERE p.created_at >= DATE '2024-06-30'
GROUP BY ALL
