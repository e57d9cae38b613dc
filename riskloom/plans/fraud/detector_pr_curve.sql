WITH scores AS (
    SELECT confidence_score AS score, is_confirmed AS positive FROM fraud_labels
    WHERE NOT isnan(confidence_score) AND is_confirmed IS NOT NULL
), curve AS (
    SELECT threshold,
        count(*) FILTER (score >= threshold AND positive) AS true_positives,
        count(*) FILTER (score >= threshold AND NOT positive) AS false_positives,
        true_positives / (true_positives + false_positives) AS "precision",
        coalesce(true_positives / nullif(count(*) FILTER (positive), 0), 0) AS recall,
        2 * true_positives / (true_positives + false_positives + count(*) FILTER (positive))
            AS f1_score
    FROM (SELECT DISTINCT score AS threshold FROM scores), scores
    GROUP BY threshold
)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold) = 1 AS is_optimal FROM curve
