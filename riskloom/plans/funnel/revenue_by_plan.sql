SELECT plan, count(user_id) AS customers,
    coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue, avg(revenue) AS avg_revenue,
    round_even((100000 * total_revenue)::DOUBLE
        / nullif(100 * sum(total_revenue) OVER (), 0), 0) / 10 AS revenue_share,
    (count(*) * coalesce(MAP {'basic': 29, 'pro': 79, 'enterprise': 199}[plan], 0))::DECIMAL(22, 2)
        AS list_revenue
FROM funnel_events
WHERE event_type = 'paid_conversion' AND plan IS NOT NULL
GROUP BY plan
