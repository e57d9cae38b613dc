WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, device_id FROM payments
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND device_id IS NOT NULL
), smallest(user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM uses
    UNION ALL
    SELECT uses.user_id, min(offer.ring_id)
    FROM (SELECT device_id, min(ring_id) AS ring_id FROM smallest JOIN uses USING (user_id)
          GROUP BY device_id) offer
    JOIN uses USING (device_id)
    JOIN recurring.smallest known ON known.user_id = uses.user_id
    WHERE offer.ring_id < known.ring_id
    GROUP BY uses.user_id
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users,
        count(DISTINCT device_id) AS ring_devices,
        count(DISTINCT user_id)
            FILTER (user_id IN (SELECT user_id FROM fraud_labels WHERE is_confirmed))
            AS ring_fraud_users
    FROM smallest JOIN uses USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, rings.* FROM smallest JOIN rings USING (ring_id) WHERE ring_users > 1
