SELECT mart, row_count, coalesce(counted, 0)::BIGINT AS chargebacks_counted,
    coalesce(amount, 0)::DECIMAL(22, 2) AS amount_counted
FROM (
    SELECT 'fct_chargebacks', count(*), count(*), sum(chargeback_amount) FROM {{fct_chargebacks}}
    UNION ALL
    SELECT 'chargeback_daily_summary', count(*), sum(total_chargebacks), sum(chargeback_amount)
    FROM {{chargeback_daily_summary}}
    UNION ALL
    SELECT 'chargeback_by_dimension', count(*), sum(total_chargebacks), sum(total_amount)
    FROM {{chargeback_by_dimension}}
) totals(mart, row_count, counted, amount)
