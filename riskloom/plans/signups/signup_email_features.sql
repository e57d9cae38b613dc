WITH parts AS (
    SELECT user_id, split_part(coalesce(email, ''), '@', 1) AS local_part,
        split_part(coalesce(email, ''), '@', 2) AS domain,
        regexp_extract_all(local_part, '(?s).') AS characters
    FROM signups
)
SELECT user_id, len(characters)::INT AS email_length,
    coalesce(list_entropy(characters), 0) AS email_entropy,
    coalesce(len(regexp_extract_all(local_part, '\p{Nd}')) / nullif(email_length, 0), 0)
        AS email_digit_ratio,
    len(regexp_extract_all(local_part, '[^\pL\pN]'))::INT AS email_special_char_count,
    regexp_matches(local_part, '\p{Nd}\z')::INT AS has_numeric_suffix,
    (domain IN ('fleetbox.example', 'oncemail.example', 'voidpost.example'))::INT
        AS is_disposable_email,
    (domain IN ('postbay.example', 'mailnest.example', 'inboxly.example'))::INT
        AS is_common_email_provider,
    3 * is_disposable_email + email_entropy / 2 + 2 * email_digit_ratio
        + (1 - is_common_email_provider) AS email_risk_score
FROM parts
