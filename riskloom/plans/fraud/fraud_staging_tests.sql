WITH staged AS (SELECT * FROM payments WHERE transaction_id IS NOT NULL),
cells(table_name, column_name, value) AS (
    SELECT 'payments', 'transaction_id', transaction_id::VARCHAR FROM staged
    UNION ALL SELECT 'payments', 'user_id', user_id::VARCHAR FROM staged
    UNION ALL SELECT 'payments', 'amount', amount::VARCHAR FROM staged
    UNION ALL SELECT 'payments', 'status', status FROM staged
    UNION ALL SELECT 'app_users', 'user_id', user_id::VARCHAR FROM app_users
    UNION ALL SELECT 'app_users', 'account_status', account_status FROM app_users
    UNION ALL SELECT 'devices', 'device_id', device_id::VARCHAR FROM devices
        WHERE device_id IS NOT NULL
    UNION ALL SELECT 'fraud_labels', 'fraud_event_id', fraud_event_id::VARCHAR FROM fraud_labels
    UNION ALL SELECT 'fraud_labels', 'fraud_type', fraud_type FROM fraud_labels
),
tests(table_name, column_name, test_names, accepted) AS (VALUES
    ('payments', 'transaction_id', ['unique', 'not_null'], []),
    ('payments', 'user_id', ['not_null'], []),
    ('payments', 'amount', ['not_null'], []),
    ('payments', 'status', ['accepted_values'], ['pending', 'completed', 'failed', 'cancelled']),
    ('app_users', 'user_id', ['unique', 'not_null'], []),
    ('app_users', 'account_status', ['accepted_values'],
        ['active', 'suspended', 'banned', 'deleted']),
    ('devices', 'device_id', ['unique', 'not_null'], []),
    ('fraud_labels', 'fraud_event_id', ['unique', 'not_null'], []),
    ('fraud_labels', 'fraud_type', ['accepted_values'],
        ['chargeback', 'account_takeover', 'synthetic_identity', 'friendly_fraud', 'card_testing'])
),
judged AS (
    SELECT table_name, column_name, test_name, n,
        CASE test_name
            WHEN 'unique' THEN value IS NOT NULL AND n > 1
            WHEN 'not_null' THEN value IS NULL
            ELSE NOT list_contains(accepted, value)
        END AS offends
    FROM (SELECT *, unnest(test_names) AS test_name FROM tests)
    LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
)
SELECT table_name, column_name, test_name,
    coalesce(sum(if(test_name = 'not_null', n, 1)) FILTER (offends), 0)::BIGINT AS failures,
    coalesce(sum(n) FILTER (offends), 0)::BIGINT AS failing_rows,
    failures = 0 AS passed
FROM judged
GROUP BY table_name, column_name, test_name
