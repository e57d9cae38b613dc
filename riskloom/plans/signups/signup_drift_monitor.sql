WITH given AS (
    FROM (SELECT user_id, COLUMNS(* EXCLUDE (user_id, is_fraud))::DOUBLE
          FROM {{signup_model_features}})
    UNPIVOT INCLUDE NULLS (x FOR signal IN (COLUMNS(* EXCLUDE (user_id))))
    UNION ALL SELECT user_id, 'fraud_probability', fraud_probability FROM {{signup_rule_scores}}
), dated AS (
    SELECT signal, if(isfinite(x), round(x, 6), NULL) AS x,
        signup_timestamp < '2024-04-01' AS is_baseline,
        date_trunc('month', signup_timestamp)::DATE AS year_month
    FROM given JOIN signups USING (user_id) WHERE signup_timestamp < '2024-07-01'
), deciles AS (
    SELECT signal, list(x ORDER BY x) AS sorted,
        [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM dated WHERE is_baseline AND x IS NOT NULL GROUP BY signal
), binned AS (
    SELECT dated.*, if(x IS NULL, -1, coalesce(len([c FOR c IN cuts IF c < x]), 0)) AS bin
    FROM dated LEFT JOIN (SELECT signal, cuts FROM deciles) USING (signal)
), months AS (
    SELECT DISTINCT signal, year_month, unnest(range(-1, 10)) AS bin FROM dated WHERE NOT is_baseline
), counted AS (
    SELECT signal, is_baseline, year_month, bin, count(*) AS n FROM binned GROUP BY ALL
), shares AS (
    SELECT m.signal, m.year_month,
        coalesce(sum(n) FILTER (is_baseline), 0)::BIGINT AS baseline_rows,
        sum(n) FILTER (NOT is_baseline)::BIGINT AS month_rows,
        greatest(sum(n) FILTER (is_baseline AND c.bin = m.bin) / baseline_rows, 0.0001) AS b,
        greatest(sum(n) FILTER (NOT is_baseline AND c.bin = m.bin) / month_rows, 0.0001) AS a
    FROM months m
    JOIN counted c ON c.signal = m.signal AND (c.is_baseline OR c.year_month = m.year_month)
    GROUP BY m.signal, m.year_month, m.bin
)
SELECT signal, year_month, baseline_rows, month_rows,
    if(baseline_rows > 0, sum((a - b) * ln(a / b)), NULL) AS psi,
    coalesce(psi > 0.2, false) AS drifted
FROM shares GROUP BY signal, year_month, baseline_rows, month_rows
