WITH months AS (
    SELECT year_month, sum(campaigns_total)::BIGINT AS total_campaigns,
        sum(campaigns_sent)::BIGINT AS total_sent
    FROM {{campaign_monthly_counts}} GROUP BY year_month
)
SELECT *, lag(total_sent) OVER (ORDER BY year_month) AS prev_month_sent,
    round(10000 * (total_sent - prev_month_sent) / nullif(prev_month_sent, 0)) / 100 AS growth_pct,
    round(10000 * total_sent / total_campaigns) / 100 AS completion_rate
FROM months
