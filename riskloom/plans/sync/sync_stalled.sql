SELECT table_name, sync_date, last_max_id, synced_at,
    date_sub('hour', synced_at, TIMESTAMP '2024-07-01 12:00:00') AS hours_stalled
FROM {{sync_day_state}}
WHERE NOT is_finished AND synced_at < TIMESTAMP '2024-06-30 12:00:00'
