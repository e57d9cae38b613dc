WITH judged AS (
    SELECT v.account_id, u.anonymized_at, v.version_id, v.contact_id,
        unnest(['name', 'email', 'phone', 'address']) AS field,
        unnest([starts_with(v.name, 'ANON_'),
            starts_with(v.email, 'deleted_') AND ends_with(v.email, '@anonymized.local'),
            v.phone = '000-000-0000', v.address = 'REDACTED']) AS clean
    FROM contact_versions v JOIN app_users u ON u.user_id = v.account_id
    WHERE u.anonymized_at IS NOT NULL
)
SELECT account_id, anonymized_at, count(DISTINCT version_id) AS exposed_versions,
    count(DISTINCT contact_id) AS exposed_contacts,
    list_sort(list(DISTINCT field)) AS exposed_fields
FROM judged WHERE NOT clean
GROUP BY account_id, anonymized_at
