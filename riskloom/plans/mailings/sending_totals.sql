SELECT coalesce(sum(automation_emails_30d), 0)::BIGINT AS automation,
    coalesce(sum(campaign_emails_30d), 0)::BIGINT AS campaigns,
    coalesce(sum(transactional_emails_30d), 0)::BIGINT AS transactional
FROM {{sending_stats_30d}}
