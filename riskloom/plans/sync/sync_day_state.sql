SELECT * EXCLUDE (entry_id), count(*) OVER same_day AS checkpoints,
    dense_rank() OVER (PARTITION BY table_name ORDER BY sync_date DESC) <= 10 AS on_board
FROM {{sync_checkpoints}}
WINDOW same_day AS (PARTITION BY table_name, sync_date)
QUALIFY row_number() OVER (same_day ORDER BY synced_at DESC, entry_id DESC) = 1
