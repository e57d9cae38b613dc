WITH sales AS (
    SELECT created_at::DATE AS day, count(*) AS total_transactions,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_revenue,
        count(DISTINCT user_id) AS unique_customers, avg((is_3ds IS TRUE)::INT) AS pct_3ds
    FROM payments WHERE created_at IS NOT NULL GROUP BY day
), days AS (
    SELECT sales.*, count(f.chargeback_day) AS total_chargebacks,
        coalesce(sum(f.chargeback_amount), 0)::DECIMAL(22, 2) AS chargeback_amount,
        coalesce(sum(f.recovered_amount), 0)::DECIMAL(22, 2) AS recovered,
        coalesce(sum(f.net_chargeback_loss), 0)::DECIMAL(22, 2) AS net_loss,
        count(*) FILTER (f.reason_category = 'fraud') AS fraud_chargebacks,
        count(*) FILTER (f.reason_category = 'service') AS service_chargebacks,
        count(*) FILTER (f.reason_category = 'authorization') AS auth_chargebacks,
        count(*) FILTER (f.reason_category = 'processing') AS processing_chargebacks,
        count(*) FILTER (f.dispute_filed) AS disputes_filed,
        count(*) FILTER (f.dispute_won) AS disputes_won,
        count(*) FILTER (NOT f.dispute_won) AS disputes_lost,
        avg(f.chargeback_amount) AS avg_chargeback_amount,
        avg(f.days_to_chargeback) AS avg_days_to_chargeback
    FROM sales LEFT JOIN {{chargeback_facts}} f ON f.chargeback_day = sales.day
    GROUP BY ALL
)
SELECT *, total_chargebacks / total_transactions AS chargeback_rate,
    chargeback_amount::DOUBLE / nullif(total_revenue, 0) AS chargeback_amount_rate,
    disputes_won / nullif(disputes_filed, 0) AS dispute_win_rate,
    fraud_chargebacks / nullif(total_chargebacks, 0) AS fraud_chargeback_pct,
    avg(chargeback_rate) OVER seven AS chargeback_rate_7d_avg,
    avg(chargeback_rate) OVER thirty AS chargeback_rate_30d_avg,
    (sum(total_chargebacks) OVER seven)::BIGINT AS chargebacks_7d,
    (sum(net_loss) OVER thirty)::DECIMAL(22, 2) AS net_loss_30d
FROM days
WINDOW seven AS (ORDER BY day ROWS 6 PRECEDING), thirty AS (ORDER BY day ROWS 29 PRECEDING)
