WITH counts AS (
    SELECT day, count(*) AS transaction_count,
        count(*) FILTER (transaction_id IN (SELECT transaction_id FROM fraud_labels))
            AS fraud_count,
        count(*) FILTER (transaction_id IN (
            SELECT transaction_id FROM fraud_labels WHERE fraud_source IN ('rule', 'ml_model')
        )) AS detected_count,
        count(*) FILTER (transaction_id IN (SELECT transaction_id FROM chargebacks))
            AS chargeback_count
    FROM (
        SELECT transaction_id, min(created_at)::DATE AS day
        FROM payments WHERE transaction_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
    )
    GROUP BY day
)
SELECT *, 100 * fraud_count / transaction_count AS fraud_rate,
    100 * chargeback_count / transaction_count AS chargeback_rate,
    100 * detected_count / nullif(fraud_count, 0) AS detection_rate
FROM counts
