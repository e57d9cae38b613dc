SELECT user_id, window_start, window_start + INTERVAL 24 HOURS AS window_end,
    count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_sum
FROM (
    SELECT *, date_trunc('hour', created_at) - to_hours(unnest(range(24))) AS window_start
    FROM payments
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY user_id, window_start
HAVING txn_count > 20
