WITH period AS (
    SELECT min(chargeback_date)::DATE AS start_date, max(chargeback_date)::DATE AS end_date
    FROM chargebacks
), sales AS (
    SELECT count(*) AS total_transactions, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_revenue
    FROM payments JOIN period ON created_at BETWEEN start_date AND end_date
), losses AS (
    SELECT count(*) AS total_chargebacks,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS chargeback_amount,
        count(*) FILTER (dispute_filed) AS disputes_filed,
        count(*) FILTER (dispute_won) AS disputes_won,
        coalesce(sum(amount) FILTER (dispute_won), 0)::DECIMAL(22, 2) AS recovered
    FROM chargebacks JOIN period ON chargeback_date BETWEEN start_date AND end_date
)
SELECT *, (chargeback_amount - recovered)::DECIMAL(22, 2) AS net_loss,
    if(total_transactions > 0, 100 * total_chargebacks / total_transactions, 0) AS chargeback_rate,
    if(total_revenue > 0, 100 * chargeback_amount::DOUBLE / total_revenue, 0)
        AS chargeback_amount_rate,
    if(disputes_filed > 0, 100 * disputes_won / disputes_filed, 0) AS dispute_win_rate
FROM period POSITIONAL JOIN sales POSITIONAL JOIN losses
