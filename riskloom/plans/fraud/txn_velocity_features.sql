WITH windowed AS (
    SELECT transaction_id, user_id, device_id, amount, currency, payment_method, country_code,
        created_at,
        count(*) OVER last_hour AS txn_count_1h,
        count(*) OVER last_day AS txn_count_24h,
        (sum(amount) OVER last_day)::DECIMAL(22, 2) AS amount_sum_24h,
        avg(amount) OVER ever AS user_avg_amount,
        sum(amount) OVER ever AS spent,
        count(amount) OVER ever AS priced
    FROM payments
    WHERE transaction_id IS NOT NULL
    WINDOW ever AS (PARTITION BY user_id),
        last_hour AS (PARTITION BY user_id ORDER BY created_at
            RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW),
        last_day AS (PARTITION BY user_id ORDER BY created_at
            RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
)
SELECT * EXCLUDE (spent, priced),
    hour(created_at)::INT AS hour_of_day,
    (dayofweek(created_at) + 1)::INT AS day_of_week,
    coalesce(hour_of_day <= 5, false) AS is_night_transaction,
    coalesce(day_of_week IN (1, 7), false) AS is_weekend,
    coalesce(amount % 100 = 0, false) AS is_round_amount,
    if(spent > 0, (amount - user_avg_amount) / user_avg_amount, 0) AS amount_deviation_ratio,
    txn_count_1h > 5 AS high_velocity_1h,
    txn_count_24h > 20 AS high_velocity_24h,
    coalesce(spent > 0 AND amount * priced > 4 * spent, false) AS unusual_amount
FROM windowed
