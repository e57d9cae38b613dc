WITH countries AS (
    SELECT country_code AS country, count(*) AS transaction_count,
        (SELECT count(chargeback_id) FROM chargebacks c WHERE c.country = p.country_code)
            AS chargeback_count
    FROM payments p WHERE country_code IS NOT NULL AND transaction_id IS NOT NULL
    GROUP BY country_code
), rates AS (SELECT *, 100 * chargeback_count / transaction_count AS rate FROM countries)
SELECT (row_number() OVER (ORDER BY rate DESC, country))::INT AS position, *
FROM rates QUALIFY position <= 10
