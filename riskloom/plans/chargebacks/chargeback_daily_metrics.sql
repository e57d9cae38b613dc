WITH sales AS (
    SELECT created_at::DATE AS day, count(transaction_id) AS total_transactions,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_revenue, avg(is_3ds::INT) AS pct_3ds
    FROM payments WHERE created_at IS NOT NULL GROUP BY day
), days AS (
    SELECT sales.*, count(c.chargeback_id) AS total_chargebacks,
        coalesce(sum(c.amount), 0)::DECIMAL(22, 2) AS chargeback_amount
    FROM sales LEFT JOIN chargebacks c ON c.chargeback_date::DATE = sales.day
    GROUP BY ALL
)
SELECT *, total_chargebacks / nullif(total_transactions, 0) AS chargeback_rate,
    chargeback_amount::DOUBLE / nullif(total_revenue, 0) AS chargeback_amount_rate,
    avg(chargeback_rate) OVER seven AS chargeback_rate_7d,
    (sum(total_revenue) OVER seven)::DECIMAL(22, 2) AS revenue_7d,
    coalesce(chargeback_rate > 0.01, false) AS above_threshold
FROM days
WINDOW seven AS (ORDER BY day ROWS 6 PRECEDING)
