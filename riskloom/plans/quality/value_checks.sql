WITH findings(table_name, column_name, check_type, bad_rows, null_pct, min_value, max_value,
    invalid_values, null_limit) AS (
    SELECT 'payments', 'user_id', 'null_percentage', count(*) - count(user_id),
        coalesce(100 * (count(*) - count(user_id)) / nullif(count(*), 0), 0),
        NULL::DECIMAL(12, 2), NULL::DECIMAL(12, 2), NULL::VARCHAR[], 1
    FROM payments
    UNION ALL
    SELECT 'app_users', 'email', 'null_percentage', count(*) - count(email),
        coalesce(100 * (count(*) - count(email)) / nullif(count(*), 0), 0), NULL, NULL, NULL, 0
    FROM app_users
    UNION ALL
    SELECT 'payments', 'amount', 'range', count(*) FILTER (amount NOT BETWEEN 0 AND 1000000),
        NULL, min(amount), max(amount), NULL, NULL
    FROM payments
    UNION ALL
    SELECT 'payments', 'status', 'enum', count(*), NULL, NULL, NULL,
        coalesce(list_sort(list(DISTINCT status)), []), NULL
    FROM payments WHERE status NOT IN ('pending', 'completed', 'failed', 'refunded')
    UNION ALL
    SELECT 'app_users', 'account_status', 'enum', count(*), NULL, NULL, NULL,
        coalesce(list_sort(list(DISTINCT account_status)), []), NULL
    FROM app_users WHERE account_status NOT IN ('active', 'inactive', 'suspended', 'deleted')
)
SELECT * EXCLUDE (null_limit), coalesce(null_pct <= null_limit, bad_rows = 0) AS passed
FROM findings
