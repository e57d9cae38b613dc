WITH newest(table_name, max_hours, updated, created) AS (
    SELECT 'payments', 24, NULL::TIMESTAMP, max(created_at) FROM payments
    UNION ALL SELECT 'app_users', 48, NULL, max(created_at) FROM app_users
    UNION ALL SELECT 'activity_logs', 6, max(updated_at), max(created_at) FROM activity_logs
)
SELECT table_name, max_hours,
    CASE WHEN updated IS NOT NULL THEN 'updated_at' WHEN created IS NOT NULL THEN 'created_at' END
        AS column_used,
    coalesce(updated, created) AS last_update,
    date_sub('hour', last_update, TIMESTAMP '2024-07-01 12:00:00') AS hours_old,
    coalesce(hours_old <= max_hours, false) AS passed
FROM newest
