WITH per_user AS (
    SELECT user_id, count(*) FILTER (event_name = 'page_view') AS views,
        count(*) FILTER (event_name = 'add_to_cart') AS carts,
        count(*) FILTER (event_name = 'purchase') AS purchases
    FROM activity_logs WHERE created_at >= DATE '2024-06-24' GROUP BY user_id
)
SELECT (row_number() OVER (ORDER BY purchases DESC, user_id NULLS LAST))::INT AS position, *
FROM per_user WHERE views > 0
QUALIFY position <= 100
