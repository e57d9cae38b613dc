WITH ranked AS (
    SELECT fraud_source, confidence_score AS score, is_confirmed AS positive,
        count(*) FILTER (is_confirmed) OVER downward AS hits,
        count(*) OVER downward AS flagged,
        count(*) FILTER (is_confirmed) OVER (PARTITION BY fraud_source) AS positives,
        (rank() OVER upward + count(*) OVER upward) / 2 AS middle_rank
    FROM fraud_labels
    WHERE NOT isnan(confidence_score) AND is_confirmed IS NOT NULL AND fraud_source IS NOT NULL
    WINDOW downward AS (PARTITION BY fraud_source ORDER BY confidence_score DESC),
        upward AS (PARTITION BY fraud_source ORDER BY confidence_score)
)
SELECT fraud_source, count(*) AS total_samples, count(*) FILTER (positive) AS fraud_samples,
    count(*) FILTER (score > 0.5 AND positive) AS true_positives,
    count(*) FILTER (score > 0.5 AND NOT positive) AS false_positives,
    count(*) FILTER (score <= 0.5 AND NOT positive) AS true_negatives,
    count(*) FILTER (score <= 0.5 AND positive) AS false_negatives,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
    coalesce(true_positives / nullif(fraud_samples, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
    (sum(middle_rank) FILTER (positive) - fraud_samples * (fraud_samples + 1) / 2)
        / nullif(fraud_samples * (total_samples - fraud_samples), 0) AS roc_auc,
    avg(hits / flagged) FILTER (positive) AS average_precision,
    if(fraud_samples > 0, first(score ORDER BY hits / (flagged + positives) DESC, score), NULL)
        AS optimal_threshold
FROM ranked
GROUP BY fraud_source
