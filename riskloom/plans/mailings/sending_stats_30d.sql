SELECT account_id, count(*) AS emails_30d,
    count(*) FILTER (type = 'automation') AS automation_emails_30d,
    count(*) FILTER (type = 'campaign') AS campaign_emails_30d,
    count(*) FILTER (type = 'transactional') AS transactional_emails_30d,
    TIMESTAMP '2024-07-01 12:00:00' AS updated_at
FROM mailings
WHERE status = 'sent' AND created_at >= TIMESTAMP '2024-06-01 12:00:00'
GROUP BY account_id
