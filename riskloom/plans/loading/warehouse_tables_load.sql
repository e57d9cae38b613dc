WITH measured AS (
    SELECT 'payments' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM payments
    UNION ALL BY NAME
    SELECT 'app_users' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM app_users
    UNION ALL BY NAME
    SELECT 'devices' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM devices
    UNION ALL BY NAME
    SELECT 'fraud_labels' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM fraud_labels
    UNION ALL BY NAME
    SELECT 'chargebacks' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM chargebacks
    UNION ALL BY NAME
    SELECT 'signups' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM signups
    UNION ALL BY NAME
    SELECT 'funnel_events' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM funnel_events
    UNION ALL BY NAME
    SELECT 'activity_logs' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM activity_logs
    UNION ALL BY NAME
    SELECT 'shops' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM shops
    UNION ALL BY NAME
    SELECT 'mailings' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM mailings
    UNION ALL BY NAME
    SELECT 'partner_responses' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM partner_responses
    UNION ALL BY NAME
    SELECT 'contact_versions' AS table_name,
        [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM contact_versions
)
SELECT table_name, column_name,
    replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_values
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
JOIN information_schema.columns USING (table_name, column_name)
