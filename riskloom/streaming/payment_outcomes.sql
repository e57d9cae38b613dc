WITH ranked AS (
    SELECT *, transaction_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _loaded_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
            user_id DESC NULLS LAST) AS is_current,
        user_id NOT IN (SELECT user_id FROM app_users) AND user_id IS NOT NULL AS is_unknown
    FROM payments
), tested AS (
    SELECT *, [name FOR name IN [
        if(transaction_id IS NULL, 'null_transaction_id', NULL),
        if(user_id IS NULL, 'null_user_id', NULL),
        if(is_unknown, 'unknown_user', NULL),
        if(amount IS NULL, 'null_amount', NULL),
        if(status NOT IN ('pending', 'completed', 'failed', 'cancelled'), 'invalid_status', NULL)
    ] IF name IS NOT NULL AND is_current] AS failed_tests
    FROM ranked
)
SELECT transaction_id, user_id, amount, status, _loaded_at,
    CASE WHEN NOT is_current THEN 'superseded' WHEN len(failed_tests) > 0 THEN 'quarantined'
        ELSE 'accepted' END AS outcome,
    failed_tests
FROM tested
