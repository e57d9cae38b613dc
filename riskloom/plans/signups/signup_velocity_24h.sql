WITH counted AS (
    SELECT user_id,
        (SELECT count(*) FROM signups o
         WHERE o.ip_address = s.ip_address AND o.user_id <> s.user_id AND o.signup_timestamp
            BETWEEN s.signup_timestamp - INTERVAL 24 HOURS AND s.signup_timestamp
        ) AS ip_signups_24h,
        (SELECT count(*) FROM signups o
         WHERE o.device_fingerprint = s.device_fingerprint AND o.user_id <> s.user_id
            AND o.signup_timestamp
            BETWEEN s.signup_timestamp - INTERVAL 24 HOURS AND s.signup_timestamp
        ) AS device_signups_24h
    FROM signups s
)
SELECT *, ip_signups_24h > 3 AS high_ip_velocity, device_signups_24h > 2 AS high_device_velocity,
    ip_signups_24h + 2 * device_signups_24h AS velocity_score
FROM counted
