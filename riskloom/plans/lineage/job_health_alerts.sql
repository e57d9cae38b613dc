SELECT job_name, count(*) AS run_count, count(*) FILTER (status = 'failed') AS failed_runs,
    count(*) FILTER (duration_seconds > 300) AS slow_runs,
    count(*) FILTER (status = 'failed' AND later_successes = 0) AS failure_streak,
    max(started_at) AS last_started_at,
    max(duration_seconds) FILTER (age = 1) AS last_duration_seconds,
    CASE WHEN failure_streak >= 2 THEN 'escalate' WHEN failure_streak = 1 THEN 'failure'
        WHEN last_duration_seconds > 300 THEN 'slow' ELSE 'none' END AS alert
FROM (
    SELECT *, row_number() OVER newest_first AS age,
        count(*) FILTER (status = 'success') OVER newest_first AS later_successes
    FROM {{sql_runs}} WHERE job_name IS NOT NULL AND started_at IS NOT NULL
    WINDOW newest_first AS (PARTITION BY job_name ORDER BY started_at DESC, run_id DESC)
)
GROUP BY job_name
