WITH given AS (
    SELECT partner_id, path, json_extract(details, path) AS amount,
        json_keys(amount)[1] AS currency, json_extract(amount, '$.*')[1] AS keyed
    FROM {{partner_details}},
        unnest(['$.referrals.revenue', '$.commissions.paid', '$.commissions.pending']) paths(path)
), valued AS (
    SELECT *, MAP {'USD': 10000, 'EUR': 11000, 'GBP': 12700, 'CAD': 7400, 'AUD': 6600,
            'JPY': 67}[upper(currency)] AS rate,
        try_cast(CASE
            WHEN json_type(amount) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN amount ->> '$'
            WHEN json_type(keyed) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(keyed ->> '$', '[+-]?[0-9.]+') THEN keyed ->> '$'
        END AS DECIMAL(30, 12)) AS value
    FROM given
), converted AS (
    SELECT *, coalesce(round_even(
        round_even((100 * value)::VARCHAR::DOUBLE, 0) * coalesce(rate, 10000) / 10000, 0) / 100, 0)
        AS usd
    FROM valued
)
SELECT partner_id, max(usd) FILTER (path LIKE '%revenue') AS revenue_usd,
    max(usd) FILTER (path LIKE '%paid') AS commissions_paid_usd,
    max(usd) FILTER (path LIKE '%pending') AS commissions_pending_usd,
    bool_and(currency IS NULL OR rate IS NOT NULL) AS rate_found
FROM converted
GROUP BY partner_id
