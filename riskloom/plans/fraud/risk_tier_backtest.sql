WITH tiers(risk_tier, level) AS (VALUES ('low', 0), ('medium', 1), ('high', 2)),
judged AS (
    SELECT max(level) AS reached, bool_or(is_fraud) AS fraud
    FROM {{fct_transactions}} JOIN tiers USING (risk_tier)
    GROUP BY transaction_id
)
SELECT risk_tier,
    count(*) FILTER (reached = level) AS transaction_count,
    count(*) FILTER (reached = level AND fraud) AS fraud_count,
    100 * fraud_count / nullif(transaction_count, 0) AS fraud_rate,
    100 * avg((reached >= level)::INT) FILTER (fraud) AS detection_rate,
    100 * avg((reached >= level)::INT) FILTER (NOT fraud) AS false_positive_rate
FROM tiers LEFT JOIN judged ON true
GROUP BY risk_tier
