SELECT created_at::DATE AS day, event_name, count(*) AS event_count
FROM activity_logs
WHERE created_at >= DATE '2024-06-01'
GROUP BY ALL
