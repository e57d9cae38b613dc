SELECT user_id, coalesce(max(e.stage_rank), 0) AS stage_rank,
    ['Signup Only', 'Email Sent', 'Opened', 'Clicked', 'Trial', 'Paid']
        [coalesce(max(e.stage_rank), 0) + 1] AS max_stage
FROM app_users LEFT JOIN {{stage_events}} e USING (user_id)
GROUP BY user_id
