WITH points AS (SELECT * FROM features WHERE is_anomaly IN (0, 1)), models AS $current_model,
outcomes AS (
    SELECT CAST(label AS VARCHAR) AS report_row,
        count(*) FILTER (is_anomaly = label AND predicted = label) AS true_positives,
        count(*) FILTER (is_anomaly <> label AND predicted = label) AS false_positives,
        count(*) FILTER (is_anomaly = label AND predicted <> label) AS false_negatives,
        count(*) FILTER (is_anomaly = label) AS support,
        coalesce(avg(CAST(predicted = is_anomaly AS INT)), 0) AS accuracy
    FROM (SELECT unnest([0, 1]) AS label)
    LEFT JOIN (SELECT *, CAST(anomaly AS INT) AS predicted FROM $scored) ON true
    GROUP BY ALL
),
classes AS $quality
SELECT report_row, "precision", recall, f1, support, accuracy FROM classes
UNION ALL
SELECT mean, coalesce(sum("precision" * weight) / nullif(sum(weight), 0), 0),
    coalesce(sum(recall * weight) / nullif(sum(weight), 0), 0),
    coalesce(sum(f1 * weight) / nullif(sum(weight), 0), 0),
    CAST(sum(support) AS BIGINT), any_value(accuracy)
FROM (
    SELECT *, unnest(['macro avg', 'weighted avg']) AS mean, unnest([1, support]) AS weight
    FROM classes
)
GROUP BY mean
