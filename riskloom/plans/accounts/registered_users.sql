SELECT user_id, email, account_status, created_at, false AS inserted FROM app_users
UNION ALL
SELECT user_id, email, 'active', signup_timestamp, true
FROM signups s
WHERE email IS NOT NULL
    AND NOT EXISTS (FROM app_users u WHERE u.email = s.email)
    AND NOT EXISTS (FROM app_users u WHERE u.user_id = s.user_id)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY signup_timestamp, user_id) = 1
