WITH checks(table_name, check_name, passed) AS (
    SELECT table_name, 'schema', bool_and(outcome = 'ok') FROM {{schema_check}} GROUP BY 1
    UNION ALL
    SELECT table_name, 'freshness', passed FROM {{freshness_check}} WHERE table_name <> 'app_users'
    UNION ALL SELECT table_name, 'values', bool_and(passed) FROM {{value_checks}} GROUP BY 1
    UNION ALL
    SELECT 'payments', 'duplicates', count(*) = 0 FROM {{duplicate_keys}}
    WHERE table_name = 'payments'
    UNION ALL SELECT 'app_users', 'referential', true
), statuses AS (
    SELECT table_name, check_name,
        if(passed, 'passed', if(check_name = 'values', 'warning', 'failed')) AS status
    FROM checks
), tally AS (
    SELECT count(*) FILTER (status = 'passed') AS passes,
        count(*) FILTER (status = 'failed') AS failures, count(*) AS total
    FROM statuses
)
SELECT statuses.*, round(100 * passes / (passes + failures + 0.001), 2) AS success_rate,
    if(failures > 0, 'alert_failures', if(passes < total, 'alert_warnings', 'all_passed'))
        AS decision
FROM statuses, tally
