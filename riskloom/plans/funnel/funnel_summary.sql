WITH winners AS (
    SELECT dimension, first(segment ORDER BY
        if(dimension = 'variant', clicked, converted) / total_users DESC, segment) AS best
    FROM {{conversion_by_attribute}} GROUP BY dimension
)
SELECT (SELECT count(*) FROM app_users) AS total_users,
    (SELECT best FROM winners WHERE dimension = 'source') AS best_source,
    (SELECT best FROM winners WHERE dimension = 'device') AS best_device,
    (SELECT best FROM winners WHERE dimension = 'country') AS best_country,
    (SELECT best FROM winners WHERE dimension = 'variant') AS best_variant,
    count(*) AS paying_customers, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue,
    total_revenue::DOUBLE / nullif(paying_customers, 0) AS arpu
FROM funnel_events
WHERE event_type = 'paid_conversion'
