SELECT u.user_id, (DATE '2024-07-01' - u.created_at::DATE)::INT AS account_age_days,
    paid.*, found.*, owned.*
FROM app_users u,
    LATERAL (
        SELECT count(*) AS total_transactions,
            count(*) FILTER (is_successful) AS successful_transactions,
            coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
            coalesce(avg(amount), 0) AS avg_amount,
            count(DISTINCT p.country_code) AS unique_countries,
            count(DISTINCT p.device_id) AS unique_devices
        FROM payments p WHERE p.user_id = u.user_id AND p.transaction_id IS NOT NULL
    ) paid,
    LATERAL (
        SELECT count(*) AS fraud_count, count(*) FILTER (is_confirmed) AS confirmed_fraud_count,
            max(l.detected_at) AS last_fraud_at
        FROM fraud_labels l WHERE l.user_id = u.user_id
    ) found,
    LATERAL (
        SELECT count(*) AS device_count, count(*) FILTER (is_emulator) AS emulator_count,
            count(*) FILTER (is_rooted) AS rooted_count
        FROM devices d WHERE d.user_id = u.user_id AND d.device_id IS NOT NULL
    ) owned
