WITH totals AS (
    SELECT shop_id, platform, sum(orders_count)::BIGINT AS total_orders, count(*) AS active_days
    FROM {{shop_usage_load}} WHERE day >= DATE '2024-06-01' GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY total_orders DESC, shop_id))::INT AS position, *
FROM totals QUALIFY position <= 10
