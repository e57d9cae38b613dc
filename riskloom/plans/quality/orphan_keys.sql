WITH declared(table_name, column_name, parent) AS (VALUES
    ('payments', 'user_id', 'app_users.user_id'), ('payments', 'device_id', 'devices.device_id'),
    ('activity_logs', 'user_id', 'app_users.user_id'),
    ('fraud_labels', 'transaction_id', 'payments.transaction_id'),
    ('chargebacks', 'transaction_id', 'payments.transaction_id')
), children(table_name, column_name, value, found) AS (
    SELECT 'payments', 'user_id', user_id, user_id IN (SELECT user_id FROM app_users) FROM payments
    UNION ALL SELECT 'payments', 'device_id', device_id,
        device_id IN (SELECT device_id FROM devices) FROM payments
    UNION ALL SELECT 'activity_logs', 'user_id', user_id,
        user_id IN (SELECT user_id FROM app_users) FROM activity_logs
    UNION ALL SELECT 'fraud_labels', 'transaction_id', transaction_id,
        transaction_id IN (SELECT transaction_id FROM payments) FROM fraud_labels
    UNION ALL SELECT 'chargebacks', 'transaction_id', transaction_id,
        transaction_id IN (SELECT transaction_id FROM payments) FROM chargebacks
)
SELECT table_name, column_name, parent, count(value) AS checked_rows,
    count(value) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (found IS NOT TRUE) AS orphan_values,
    orphan_rows = 0 AS passed
FROM declared LEFT JOIN children USING (table_name, column_name)
GROUP BY table_name, column_name, parent
