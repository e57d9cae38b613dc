WITH tested AS (
    SELECT v.ab_variant, c.clicked / c.total_users AS p1, v.clicked / v.total_users AS p2,
        (c.clicked + v.clicked) / (c.total_users + v.total_users) AS p,
        coalesce((p2 - p1)
            / nullif(sqrt(p * (1 - p) * (1 / c.total_users + 1 / v.total_users)), 0), 0) AS z,
        1.96 * sqrt(p1 * (1 - p1) / c.total_users + p2 * (1 - p2) / v.total_users) AS margin
    FROM {{ab_variant_results}} c JOIN {{ab_variant_results}} v
        ON c.ab_variant = 'control' AND v.ab_variant <> 'control'
), integrated AS (
    -- The normal density is integrated from 0 to |z| by the midpoint rule.
    SELECT *, least(abs(z), 10) / 100000 AS step,
        1 - 2 * step / sqrt(2 * pi())
            * list_sum([exp(-pow((i + 0.5) * step, 2) / 2) FOR i IN range(100000)]) AS tail
    FROM tested
)
SELECT ab_variant, p1 AS control_rate, p2 AS variant_rate,
    coalesce(100 * (p2 - p1) / nullif(p1, 0), 0) AS lift, z AS z_score,
    round(abs(tail), 4) AS p_value, tail < 0.05 AS significant,
    100 * (p2 - p1 - margin) AS ci_lower, 100 * (p2 - p1 + margin) AS ci_upper
FROM integrated
