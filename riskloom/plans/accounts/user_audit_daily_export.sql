SELECT row_number() OVER (
        ORDER BY version_id, list_position(['name', 'email', 'role'], field_changed)
    ) AS line_number,
    contact_id, field_changed, old_value, new_value, changed_at
FROM {{user_audit_trail}}
WHERE changed_at::DATE = DATE '2024-07-01'
