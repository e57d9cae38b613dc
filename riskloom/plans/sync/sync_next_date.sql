WITH states AS {{sync_day_state}}, spans AS (
    SELECT table_name, min(sync_date) AS first_date, max(sync_date) AS last_date,
        arg_max(is_finished, sync_date) AS last_finished, min(missing_date) AS first_gap
    FROM states LEFT JOIN {{sync_missing_dates}} USING (table_name)
    GROUP BY table_name
), decided AS (
    SELECT *, CASE WHEN first_gap IS NOT NULL THEN 'gap'
            WHEN NOT last_finished AND last_date <= DATE '2024-06-30' THEN 'unfinished'
            WHEN last_date + 1 <= DATE '2024-06-30' THEN 'new_day' ELSE 'done' END AS reason,
        CASE reason WHEN 'gap' THEN first_gap WHEN 'unfinished' THEN last_date
            WHEN 'new_day' THEN last_date + 1 END AS next_date
    FROM spans
)
SELECT d.table_name, first_date, last_date, next_date, reason,
    if(reason = 'done', NULL, coalesce(s.last_max_id, 0)) AS resume_after_id
FROM decided d LEFT JOIN states s ON s.table_name = d.table_name AND s.sync_date = d.next_date
