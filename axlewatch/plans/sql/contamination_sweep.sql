WITH points AS (SELECT * FROM features), models AS $current_model, verdicts AS $scored,
cuts AS (
    SELECT CAST(p AS INT) AS contamination_percent, $interpolated AS threshold
    FROM (
        SELECT *, (100 - p) * (len(scores) - 1) * 0.01 AS place
        FROM (
            SELECT list(isolation_score ORDER BY isolation_score) AS scores, unnest(range(1, 21)) AS p
            FROM verdicts
        )
    )
),
outcomes AS (
    SELECT contamination_percent, threshold,
        count(*) FILTER (isolation_score > threshold) AS flagged_rows,
        count(*) FILTER (isolation_score > threshold AND is_anomaly = 1) AS true_positives,
        count(*) FILTER (isolation_score > threshold AND is_anomaly = 0) AS false_positives,
        count(*) FILTER (isolation_score <= threshold AND is_anomaly = 1) AS false_negatives
    FROM cuts LEFT JOIN verdicts ON true
    GROUP BY ALL
)
SELECT contamination_percent, threshold, flagged_rows, "precision", recall, f1 FROM $quality
