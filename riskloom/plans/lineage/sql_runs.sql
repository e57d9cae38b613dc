WITH statements AS (
    SELECT *, doc ->> 'sql' AS text, '\s+([A-Za-z_][A-Za-z0-9_.]*)' AS name
    FROM {{riskloom.plans.activity.activity_documents}}
    WHERE event_name = 'sql_executed' AND json_type(doc, '$.sql') = 'VARCHAR'
)
SELECT id AS run_id, if(json_type(doc, '$.job') = 'VARCHAR', doc ->> 'job', NULL) AS job_name,
    if(json_type(doc, '$.status') = 'VARCHAR', doc ->> 'status', NULL) AS status,
    list_sort(list_distinct([lower(found)
        FOR found IN regexp_extract_all(text, '(?i:FROM)' || name, 1)
            || regexp_extract_all(text, '(?i:JOIN)' || name, 1)
        IF lower(found) NOT IN ('select', 'from', 'where')])) AS input_tables,
    list_sort(list_distinct([lower(found)
        FOR found IN regexp_extract_all(text, '(?i:INSERT\s+INTO)' || name, 1)
            || regexp_extract_all(text, '(?i:CREATE\s+(?:OR\s+REPLACE\s+)?TABLE)' || name, 1)
    ])) AS output_tables,
    created_at AS started_at, updated_at AS event_time,
    date_sub('microsecond', created_at, updated_at) / 1e6 AS duration_seconds
FROM statements
