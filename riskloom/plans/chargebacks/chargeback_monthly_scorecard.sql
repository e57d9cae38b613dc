WITH sales AS (
    SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS total_transactions,
        sum(amount) AS revenue, 100 * count(*) FILTER (is_3ds) / count(*) AS coverage_3ds
    FROM payments WHERE created_at IS NOT NULL GROUP BY month
), months AS (
    SELECT month, total_transactions, count(chargeback_date) AS total_chargebacks,
        100 * total_chargebacks / total_transactions AS chargeback_rate,
        100 * coalesce(sum(amount), 0)::DOUBLE / nullif(revenue, 0) AS amount_rate,
        100 * count(*) FILTER (dispute_won) / nullif(count(*) FILTER (dispute_filed), 0)
            AS dispute_win_rate,
        coverage_3ds
    FROM sales LEFT JOIN chargebacks ON date_trunc('month', chargeback_date) = month
    GROUP BY month, total_transactions, revenue, coverage_3ds
)
SELECT *, [name FOR name IN [
    if(chargeback_rate >= 1, 'chargeback_rate', NULL), if(amount_rate >= 0.5, 'amount_rate', NULL),
    if(dispute_win_rate <= 50, 'dispute_win_rate', NULL),
    if(coverage_3ds <= 70, 'coverage_3ds', NULL)
] IF name IS NOT NULL] AS missed_targets
FROM months
