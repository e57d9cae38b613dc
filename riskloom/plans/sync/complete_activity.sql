SELECT id, created_at, updated_at, event_name, event_type, user_id, entity_id, entity_type,
    properties, session_id
FROM activity_logs
WHERE created_at >= DATE '2023-01-01' AND created_at < DATE '2024-07-01'
