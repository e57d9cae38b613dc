SELECT date_trunc('month', created_at)::DATE AS year_month, account_id, count(*) AS campaigns_total,
    count(*) FILTER (status = 'sent') AS campaigns_sent,
    count(*) FILTER (status = 'draft') AS campaigns_draft,
    count(*) FILTER (status = 'scheduled') AS campaigns_scheduled
FROM mailings
WHERE type = 'campaign' AND created_at IS NOT NULL
GROUP BY ALL
