SELECT s.id AS shop_id, d::DATE AS day, s.account_id, s.created_at AS integration_created_at,
    s.platform, count(p.shop_id) AS orders_count
FROM shops s
JOIN generate_series(DATE '2023-01-01', DATE '2024-06-30', INTERVAL 1 DAY) calendar(d)
    ON s.created_at IS NULL OR d >= s.created_at::DATE
LEFT JOIN payments p
    ON p.shop_id = s.id AND p.account_id = s.account_id AND p.created_at::DATE = d::DATE
WHERE s.enabled AND s.deleted_at IS NULL AND s.platform IS NOT NULL
GROUP BY ALL
