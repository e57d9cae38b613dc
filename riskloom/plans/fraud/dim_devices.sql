SELECT d.device_id, d.device_fingerprint, d.* EXCLUDE (device_id, device_fingerprint, user_id),
    used.*, found.fraud_count,
    used.unique_users > 3 AS shared_device,
    found.fraud_count > 0 AS has_fraud_history,
    greatest(0, 100 - if(is_emulator, 40, 0) - if(is_rooted, 30, 0) - if(shared_device, 20, 0)
        - 10 * found.fraud_count)::INT AS trust_score,
    if(is_emulator OR has_fraud_history, 'untrusted',
        if(is_rooted OR shared_device, 'suspicious',
            if(used.transaction_count > 10, 'trusted', 'unknown'))) AS trust_tier
FROM devices d,
    LATERAL (
        SELECT count(*) AS transaction_count, count(DISTINCT p.user_id) AS unique_users,
            coalesce(sum(p.amount), 0)::DECIMAL(22, 2) AS total_amount,
            min(p.created_at) AS first_transaction_at, max(p.created_at) AS last_transaction_at
        FROM payments p WHERE p.device_id = d.device_id AND p.transaction_id IS NOT NULL
    ) used,
    LATERAL (
        SELECT count(l.fraud_event_id) AS fraud_count
        FROM payments p JOIN fraud_labels l USING (transaction_id)
        WHERE p.device_id = d.device_id AND l.is_confirmed
    ) found
WHERE d.device_id IS NOT NULL
