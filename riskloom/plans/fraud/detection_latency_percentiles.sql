SELECT fraud_source, count(*) AS pair_count, max(hours) AS max_hours,
    quantile_disc(hours, 0.5) AS p50_hours, quantile_disc(hours, 0.9) AS p90_hours,
    quantile_disc(hours, 0.99) AS p99_hours
FROM (
    SELECT fraud_source, date_sub('hour', created_at, detected_at) AS hours
    FROM fraud_labels JOIN payments USING (transaction_id)
)
WHERE fraud_source IS NOT NULL AND hours IS NOT NULL
GROUP BY fraud_source
