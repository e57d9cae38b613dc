WITH states AS {{sync_day_state}}, calendar AS (
    SELECT table_name,
        unnest(generate_series(min(sync_date), max(sync_date), INTERVAL 1 DAY))::DATE AS sync_date
    FROM states GROUP BY table_name
)
SELECT table_name, c.sync_date AS missing_date,
    max(s.sync_date) FILTER (s.sync_date < c.sync_date) + 1 AS gap_start,
    min(s.sync_date) FILTER (s.sync_date > c.sync_date) - 1 AS gap_end
FROM calendar c JOIN states s USING (table_name)
GROUP BY table_name, c.sync_date
HAVING NOT bool_or(s.sync_date = c.sync_date)
