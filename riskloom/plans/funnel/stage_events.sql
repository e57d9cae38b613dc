SELECT user_id, list_position(
    ['welcome_email_sent', 'email_opened', 'email_clicked', 'trial_started', 'paid_conversion'],
    event_type) AS stage_rank
FROM funnel_events
WHERE event_type NOT IN ('email_opened', 'email_clicked') OR email_type = 'welcome'
