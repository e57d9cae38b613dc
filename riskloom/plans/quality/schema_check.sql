WITH expected(table_name, column_name, expected_type) AS (VALUES
    ('payments', 'transaction_id', 'bigint'), ('payments', 'user_id', 'bigint'),
    ('payments', 'amount', 'double'), ('payments', 'currency', 'string'),
    ('payments', 'status', 'string'), ('payments', 'created_at', 'timestamp'),
    ('app_users', 'user_id', 'bigint'), ('app_users', 'email', 'string'),
    ('app_users', 'created_at', 'timestamp'), ('app_users', 'status', 'string'),
    ('activity_logs', 'id', 'bigint'), ('activity_logs', 'event_name', 'string'),
    ('activity_logs', 'user_id', 'bigint'), ('activity_logs', 'created_at', 'timestamp')
)
SELECT expected.*, replace(lower(data_type), 'varchar', 'string') AS actual_type,
    if(actual_type IS NULL, 'missing', if(actual_type = expected_type, 'ok', 'type_mismatch'))
        AS outcome
FROM expected LEFT JOIN information_schema.columns USING (table_name, column_name)
