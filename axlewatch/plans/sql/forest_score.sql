WITH points AS (SELECT * FROM features), models AS $current_model
SELECT id, isolation_score, CASE WHEN anomaly THEN -1 WHEN NOT anomaly THEN 1 END AS prediction,
    CAST(anomaly AS INT) AS predicted_label, points.is_anomaly
FROM points LEFT JOIN $scored USING (id)
