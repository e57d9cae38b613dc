WITH filled AS (
    SELECT user_id, coalesce(session_duration_seconds, 60) AS session_duration_seconds,
        coalesce(pages_viewed, 2) AS pages_viewed,
        coalesce(form_fill_time_seconds, 60) AS form_fill_time_seconds,
        coalesce(mouse_movements, 100) AS mouse_movements,
        coalesce(typing_speed_cpm, 200) AS typing_speed_cpm
    FROM signups
)
SELECT *, pages_viewed / (session_duration_seconds / 60 + 0.01) AS pages_per_minute,
    mouse_movements / (session_duration_seconds::DOUBLE + 0.01) AS mouse_density,
    CASE WHEN typing_speed_cpm > 600 THEN 3 WHEN typing_speed_cpm > 400 THEN 2
        WHEN typing_speed_cpm > 200 THEN 1 WHEN typing_speed_cpm > 0 THEN 0
    END AS typing_speed_category,
    (form_fill_time_seconds < 10)::INT AS form_fill_speed,
    (typing_speed_cpm > 600)::INT AS inhuman_typing_speed,
    (session_duration_seconds < 30 OR pages_viewed < 2 OR mouse_movements < 50)::INT
        AS low_engagement,
    2 * form_fill_speed + 3 * inhuman_typing_speed + 2 * low_engagement AS behavior_risk_score
FROM filled
