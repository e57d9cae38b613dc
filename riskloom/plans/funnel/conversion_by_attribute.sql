SELECT dimension, segment, count(*) AS total_users,
    count(*) FILTER (stage_rank >= 2) AS opened, count(*) FILTER (stage_rank >= 3) AS clicked,
    count(*) FILTER (stage_rank = 5) AS converted,
    round_even(10000 * opened / total_users, 0) / 100 AS open_rate,
    round_even(10000 * clicked / total_users, 0) / 100 AS click_rate,
    round_even(10000 * converted / total_users, 0) / 100 AS conversion_rate
FROM (
    SELECT stage_rank, unnest(['source', 'device', 'country', 'variant']) AS dimension,
        unnest([signup_source, signup_device_type, signup_country, ab_variant]) AS segment
    FROM app_users JOIN {{user_furthest_stage}} USING (user_id)
)
WHERE segment IS NOT NULL
GROUP BY dimension, segment
