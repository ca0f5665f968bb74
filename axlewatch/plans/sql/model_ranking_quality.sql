WITH points AS (SELECT * FROM features WHERE is_anomaly IN (0, 1)),
models AS (SELECT * FROM model_versions),
ranked AS (
    SELECT model_version, is_anomaly, avg(is_anomaly) OVER downwards AS precision_here,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM $scored
    WINDOW upwards AS (PARTITION BY model_version ORDER BY round(isolation_score, 9)),
        downwards AS (PARTITION BY model_version ORDER BY round(isolation_score, 9) DESC)
)
SELECT model_version, count(*) FILTER (is_anomaly = 1) AS positives,
    count(*) FILTER (is_anomaly = 0) AS negatives,
    (avg(mid_rank) FILTER (is_anomaly = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
    avg(precision_here) FILTER (is_anomaly = 1) AS average_precision
FROM models LEFT JOIN ranked USING (model_version)
GROUP BY model_version
