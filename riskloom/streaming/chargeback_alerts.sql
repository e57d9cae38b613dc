SELECT day, transaction_count, count(chargeback_id) AS chargeback_count,
    100 * chargeback_count / transaction_count AS chargeback_rate,
    100 * chargeback_count > transaction_count AS alert
FROM (
    SELECT created_at::DATE AS day, count(*) AS transaction_count
    FROM payments WHERE transaction_id IS NOT NULL AND created_at IS NOT NULL GROUP BY day
)
LEFT JOIN chargebacks ON chargeback_date::DATE = day
GROUP BY day, transaction_count
