WITH backfills AS (
    SELECT doc ->> 'backfill_id' AS backfill_id,
        first(doc ORDER BY created_at, id) AS opening, last(doc ORDER BY created_at, id) AS closing,
        min(created_at) AS started_at, max(created_at) AS ended_at
    FROM {{riskloom.plans.activity.activity_documents}}
    WHERE event_name = 'backfill_status' AND created_at IS NOT NULL
        AND json_type(doc, '$.backfill_id') = 'VARCHAR'
        AND json_type(doc, '$.table_name') = 'VARCHAR' AND json_type(doc, '$.status') = 'VARCHAR'
    GROUP BY 1
)
SELECT backfill_id, opening ->> 'table_name' AS table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY started_at DESC, backfill_id))::INT
        AS position,
    try_cast(regexp_extract(opening ->> 'start_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    try_cast(regexp_extract(opening ->> 'end_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date,
    closing ->> 'status' AS status,
    if(json_type(closing, '$.rows_affected') IN ('BIGINT', 'UBIGINT'),
        try_cast(closing ->> 'rows_affected' AS BIGINT), NULL) AS rows_affected,
    if(json_type(closing, '$.error_message') = 'VARCHAR',
        left(closing ->> 'error_message', 1000), NULL) AS error_message,
    started_at, if(status IN ('completed', 'failed'), ended_at, NULL) AS completed_at
FROM backfills
QUALIFY position <= 10
