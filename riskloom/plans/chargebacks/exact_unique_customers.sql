WITH paid AS (SELECT created_at::DATE AS paid_on, user_id FROM payments)
SELECT day, count(*) FILTER (paid_on = day) AS total_transactions,
    count(DISTINCT user_id) FILTER (paid_on = day) AS customers_day,
    count(DISTINCT user_id) AS customers_30d
FROM (SELECT DISTINCT paid_on AS day FROM paid) JOIN paid ON paid_on BETWEEN day - 29 AND day
GROUP BY day
