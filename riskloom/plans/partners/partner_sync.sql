WITH counted AS (
    SELECT *, [try_cast(CASE WHEN json_type(details, path) IS NULL THEN 0
            WHEN json_type(details, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN trunc(try_cast(json_extract_string(details, path) AS DOUBLE))
            WHEN json_type(details, path) = 'VARCHAR' THEN trunc(try_cast(
                regexp_replace(json_extract_string(details, path), '[^0-9.]', '', 'g') AS DOUBLE))
        END AS BIGINT) FOR path IN ['$.referrals.signups', '$.referrals.customers']] AS counts
    FROM {{partner_directory}} LEFT JOIN {{partner_details}} USING (partner_id)
)
SELECT partner_id, TIMESTAMP '2024-07-01 12:00:00' AS extraction_date, name, email, status,
    joining_date, country, website, counts[1] AS signups, counts[2] AS customers,
    coalesce(revenue_usd, 0) AS revenue_usd,
    coalesce(commissions_paid_usd, 0) AS commissions_paid_usd,
    coalesce(commissions_pending_usd, 0) AS commissions_pending_usd,
    if(counts[1] > 0, round_even(10000 * coalesce(counts[2], 0) / nullif(counts[1], 0), 0) / 100, 0)
        AS conversion_rate
FROM counted LEFT JOIN {{partner_amounts_usd}} USING (partner_id)
