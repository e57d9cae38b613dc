SELECT CASE WHEN json_type(doc, '$.source') = 'VARCHAR' THEN doc ->> '$.source'
        WHEN properties IS NOT NULL THEN '' END AS source,
    count(*) AS event_count
FROM {{activity_documents}}
WHERE created_at >= DATE '2024-06-30'
GROUP BY ALL
