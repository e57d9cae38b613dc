SELECT * FROM (
    SELECT 'payments', transaction_id::VARCHAR, count(*), count(DISTINCT t) FROM payments t
    GROUP BY ALL
    UNION ALL
    SELECT 'devices', device_id::VARCHAR, count(*), count(DISTINCT t) FROM devices t GROUP BY ALL
    UNION ALL
    SELECT 'fraud_labels', fraud_event_id::VARCHAR, count(*), count(DISTINCT t) FROM fraud_labels t
    GROUP BY ALL
    UNION ALL
    SELECT 'chargebacks', chargeback_id, count(*), count(DISTINCT t) FROM chargebacks t GROUP BY ALL
) counted(table_name, key_value, row_count, distinct_rows)
WHERE row_count > 1
