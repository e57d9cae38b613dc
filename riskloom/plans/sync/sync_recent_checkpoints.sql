SELECT * FROM {{sync_checkpoints}} WHERE synced_at >= DATE '2024-06-24'
