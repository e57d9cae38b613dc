WITH counts AS (
    SELECT stage_no, stage,
        if(stage_no = 1, (SELECT count(*) FROM app_users),
            (SELECT count(DISTINCT user_id) FROM {{stage_events}} WHERE stage_rank = stage_no - 1)
        ) AS user_count
    FROM (VALUES (1, 'Signup'), (2, 'Email Sent'), (3, 'Email Opened'), (4, 'Link Clicked'),
        (5, 'Trial Started'), (6, 'Paid Conversion')) steps(stage_no, stage)
), compared AS (
    SELECT *, lag(user_count) OVER (ORDER BY stage_no) AS previous,
        first(user_count) OVER (ORDER BY stage_no) AS signups
    FROM counts
)
SELECT stage_no, stage, user_count,
    round_even(10000 * user_count / nullif(signups, 0), 0) / 100 AS rate_from_signup,
    round_even(10000 * user_count / nullif(previous, 0), 0) / 100 AS stage_rate,
    coalesce(previous - user_count, 0) AS drop_off,
    round_even(10000 * drop_off / nullif(previous, 0), 0) / 100 AS drop_off_rate,
    drop_off > 0 AND row_number() OVER (ORDER BY drop_off DESC, stage_no) = 1 AS is_biggest_drop
FROM compared
