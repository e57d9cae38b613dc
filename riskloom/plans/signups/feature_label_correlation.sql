WITH pairs AS (
    -- The row of nulls lists the features even when there are no signups.
    FROM (
        SELECT COLUMNS(* EXCLUDE (user_id))::DOUBLE FROM {{signup_model_features}}
        UNION ALL BY NAME SELECT NULL AS is_fraud
    )
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (is_fraud))))
), measured AS (
    SELECT feature, count(*) FILTER (usable) AS pair_count,
        if(count(DISTINCT x) FILTER (usable) > 1 AND count(DISTINCT is_fraud) FILTER (usable) > 1,
            nullif(corr(x, is_fraud) FILTER (usable), 'NaN'), NULL) AS correlation
    FROM (SELECT *, NOT isnan(x) AND is_fraud IS NOT NULL AS usable FROM pairs)
    GROUP BY feature
)
SELECT *, correlation IS NOT NULL
    AND row_number() OVER (ORDER BY round(abs(correlation), 12) DESC NULLS LAST, feature) <= 15
    AS in_top_15
FROM measured
