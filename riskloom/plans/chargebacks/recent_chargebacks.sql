SELECT (row_number() OVER (ORDER BY chargeback_date DESC NULLS LAST, chargeback_id, amount,
        reason_category, reason_description, country, payment_method, status))::INT AS position,
    chargeback_id, chargeback_date, amount, reason_category, reason_description, country,
    payment_method, status
FROM chargebacks QUALIFY position <= 20
