WITH pending AS (
    SELECT user_id FROM app_users WHERE account_status = 'forgotten' AND anonymized_at IS NULL
), fields AS (
    SELECT 'contact_versions' AS table_name, version_id AS record_id, NULL AS field_changed,
        unnest(['name', 'email', 'phone', 'address']) AS column_name,
        unnest([name, email, phone, address]) AS value,
        unnest([name, name, name, name]) AS witness, account_id IN (FROM pending) AS is_due
    FROM contact_versions
    UNION ALL
    SELECT 'signups', user_id, NULL, unnest(['email', 'ip_address']), unnest([email, ip_address]),
        unnest([email, ip_address]), user_id IN (FROM pending)
    FROM signups
    UNION ALL
    SELECT 'payments', transaction_id, NULL, 'ip_address', ip_address, ip_address,
        user_id IN (FROM pending)
    FROM payments
    UNION ALL
    SELECT 'contact_audit', version_id, field_changed, unnest(['old_value', 'new_value']),
        unnest([old_value, new_value]), unnest([old_value, new_value]),
        field_changed <> 'role' AND contact_id IN (
            SELECT contact_id FROM contact_versions WHERE account_id IN (FROM pending))
    FROM {{user_audit_trail}}
), judged AS (
    SELECT *, coalesce(is_due, false)
        AND NOT regexp_matches(coalesce(witness, ''), '^(ANON_|deleted_)') AS erased
    FROM fields
)
SELECT table_name, record_id, field_changed, column_name,
    CASE WHEN NOT erased THEN value WHEN column_name = 'phone' THEN '000-000-0000'
        WHEN column_name LIKE '%address' THEN 'REDACTED'
        ELSE coalesce(field_changed, column_name) || ' pseudonym' END AS value,
    erased
FROM judged
