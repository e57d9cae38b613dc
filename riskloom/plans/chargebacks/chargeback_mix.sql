WITH shares AS (
    SELECT dimension, dimension_value, count(*) AS chargeback_count,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
    FROM chargebacks UNPIVOT (dimension_value FOR dimension IN (reason_category, payment_method))
    GROUP BY ALL
)
SELECT *, chargeback_count / (SELECT count(*) FROM chargebacks) AS count_share,
    total_amount::DOUBLE / nullif(sum(total_amount) OVER (PARTITION BY dimension), 0)
        AS amount_share
FROM shares
