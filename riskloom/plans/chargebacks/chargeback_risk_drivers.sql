WITH both_tables AS (
    SELECT country_code AS country, plan, payment_method, is_3ds, 1 AS paid, 0 AS lost, 0 AS fraud
    FROM payments
    UNION ALL
    SELECT country, plan, payment_method, is_3ds, 0, 1, if(reason_category = 'fraud', 1, 0)
    FROM chargebacks
), segments AS (
    SELECT dimension, segment, sum(paid) AS paid, sum(lost) AS lost, sum(fraud) AS fraud
    FROM (
        SELECT *, unnest(['country', 'plan', 'payment_method', '3ds_enabled']) AS dimension,
            unnest([country, plan, payment_method, if(is_3ds, 'true', 'false')]) AS segment
        FROM both_tables
    )
    GROUP BY ALL
)
SELECT s.dimension, s.segment, s.paid::BIGINT AS transaction_count,
    s.lost::BIGINT AS chargeback_count, s.fraud::BIGINT AS fraud_chargebacks,
    100 * s.lost / nullif(s.paid, 0) AS chargeback_rate,
    s.lost / nullif(s.paid, 0) / nullif(sum(o.lost) / nullif(sum(o.paid), 0), 0) AS relative_risk,
    s.fraud / nullif(s.paid, 0) / nullif(sum(o.fraud) / nullif(sum(o.paid), 0), 0)
        AS fraud_relative_risk,
    (row_number() OVER (PARTITION BY s.dimension ORDER BY s.lost DESC, s.segment))::INT AS position
FROM segments s
LEFT JOIN segments o ON o.dimension = s.dimension AND o.segment IS DISTINCT FROM s.segment
WHERE s.segment IS NOT NULL
GROUP BY s.dimension, s.segment, s.paid, s.lost, s.fraud
