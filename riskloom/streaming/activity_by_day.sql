SELECT id, created_at::DATE AS day, created_at, updated_at, event_name, event_type, user_id,
    entity_id, entity_type, properties, session_id
FROM activity_logs
