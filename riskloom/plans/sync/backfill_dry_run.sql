WITH created(target_table, day) AS (
    SELECT 'payments', created_at::DATE FROM payments
    UNION ALL SELECT 'app_users', created_at::DATE FROM app_users
    UNION ALL SELECT 'activity_logs', created_at::DATE FROM activity_logs
), chunks AS (
    SELECT unnest(['payments', 'app_users', 'activity_logs']) AS target_table,
        i::INT + 1 AS chunk_index, DATE '2024-01-01' + 7 * i::INT AS chunk_start,
        least(chunk_start + 6, DATE '2024-01-30') AS chunk_end
    FROM range(5) steps(i)
), counted AS (
    SELECT *, (SELECT count(*) FROM created r WHERE r.target_table = c.target_table
        AND r.day BETWEEN c.chunk_start AND c.chunk_end) AS row_count
    FROM chunks c
)
SELECT *, (sum(row_count) OVER (PARTITION BY target_table))::BIGINT AS total_rows,
    30 AS total_days, 'simulated' AS status
FROM counted
