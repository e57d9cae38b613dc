WITH entries AS (
    SELECT doc ->> 'table_name' AS table_name, try_cast(doc ->> 'sync_date' AS DATE) AS sync_date,
        try_cast(doc ->> 'last_max_id' AS BIGINT) AS last_max_id,
        try_cast(doc ->> 'is_finished' AS BOOLEAN) AS is_finished,
        created_at AS synced_at, id AS entry_id
    FROM {{riskloom.plans.activity.activity_documents}}
    WHERE event_name = 'sync_checkpoint'
        AND json_type(doc, '$.table_name') = 'VARCHAR'
        AND regexp_full_match(doc ->> 'sync_date', '\d{4}-\d\d-\d\d')
        AND json_type(doc, '$.last_max_id') IN ('BIGINT', 'UBIGINT')
        AND json_type(doc, '$.is_finished') = 'BOOLEAN'
)
SELECT * FROM entries WHERE COLUMNS(*) IS NOT NULL
