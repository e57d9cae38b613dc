WITH earned AS (
    SELECT signup_source, count(*) AS customers,
        coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue
    FROM funnel_events JOIN app_users USING (user_id)
    WHERE event_type = 'paid_conversion' GROUP BY signup_source
)
SELECT *, round_even((100 * total_revenue)::DOUBLE / total_signups, 0) / 100 AS revenue_per_signup
FROM earned
JOIN (SELECT signup_source, count(*) AS total_signups FROM app_users GROUP BY signup_source)
    USING (signup_source)
