-- Every model version, ranked by its F1 on the labelled features.
WITH points AS (SELECT * FROM features), models AS (SELECT * FROM model_versions),
outcomes AS (
    SELECT model_version, count(*) FILTER (anomaly AND is_anomaly = 1) AS true_positives,
        count(*) FILTER (anomaly AND is_anomaly = 0) AS false_positives,
        count(*) FILTER (NOT anomaly AND is_anomaly = 1) AS false_negatives
    FROM models LEFT JOIN $scored USING (model_version)
    GROUP BY ALL
)
SELECT model_version, "precision", recall, f1,
    CAST(row_number() OVER (ORDER BY f1 DESC, model_version DESC) AS INT) AS model_rank
FROM $quality
