WITH points AS $valid_requests, models AS $current_model
SELECT request_id, anomaly IS NOT NULL AS accepted, anomaly,
    CAST(CASE WHEN anomaly THEN -1 WHEN NOT anomaly THEN 1 END AS DOUBLE) AS score
FROM predict_requests LEFT JOIN $scored USING (request_id)
