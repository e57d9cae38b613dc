WITH versions AS (SELECT DISTINCT * FROM contact_versions), compared AS (
    SELECT later.version_id, unnest(['name', 'email', 'role']) AS field_changed, later.contact_id,
        unnest([earlier.name, earlier.email, earlier.role]) AS old_value,
        unnest([later.name, later.email, later.role]) AS new_value,
        later.updated_at AS changed_at, later.updated_by AS changed_by
    FROM versions later ASOF JOIN versions earlier
        ON later.contact_id = earlier.contact_id AND later.version_id > earlier.version_id
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
