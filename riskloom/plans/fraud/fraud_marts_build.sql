WITH mart_rows AS (
    SELECT 'fct_transactions' AS mart, transaction_id AS mart_key,
        user_id IS NULL OR user_id NOT IN (SELECT user_id FROM app_users) AS bad_user
    FROM {{fct_transactions}}
    UNION ALL SELECT 'fct_fraud_events', fraud_event_id, false FROM {{fct_fraud_events}}
    UNION ALL SELECT 'dim_users', user_id, false FROM app_users
    UNION ALL SELECT 'dim_devices', device_id, false FROM devices WHERE device_id IS NOT NULL
), per_key AS (
    SELECT mart, mart_key, count(*) AS n, count(*) FILTER (bad_user) AS bad
    FROM mart_rows GROUP BY ALL
)
SELECT mart, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (mart_key IS NULL), 0)::BIGINT AS null_keys,
    count(mart_key) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(bad), 0)::BIGINT AS bad_users,
    null_keys + repeated_keys + bad_users = 0 AS tests_passed
FROM (VALUES ('fct_transactions'), ('fct_fraud_events'), ('dim_users'), ('dim_devices')) m(mart)
LEFT JOIN per_key USING (mart)
GROUP BY mart
