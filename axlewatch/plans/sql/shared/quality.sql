-- The rows of "outcomes" with the precision, recall and F1 that follow from their counts.
SELECT *,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
    coalesce(
        2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0
    ) AS f1
FROM outcomes
