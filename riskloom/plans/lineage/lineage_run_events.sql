SELECT * EXCLUDE (started_at) FROM {{sql_runs}}
