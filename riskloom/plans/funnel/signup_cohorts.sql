SELECT strftime(created_at, '%Y-%m') AS signup_month, count(*) AS total_users,
    count(*) FILTER (stage_rank >= 2) AS opened, count(*) FILTER (stage_rank >= 3) AS clicked,
    count(*) FILTER (stage_rank >= 4) AS trial, count(*) FILTER (stage_rank = 5) AS paid,
    round_even(10000 * opened / total_users, 0) / 100 AS open_rate,
    round_even(10000 * clicked / total_users, 0) / 100 AS click_rate,
    round_even(10000 * trial / total_users, 0) / 100 AS trial_rate,
    round_even(10000 * paid / total_users, 0) / 100 AS conversion_rate
FROM app_users JOIN {{user_furthest_stage}} USING (user_id)
WHERE created_at IS NOT NULL
GROUP BY signup_month
