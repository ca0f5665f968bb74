WITH source AS $topic
SELECT * EXCLUDE (readings, alert), CAST(alert AS DOUBLE) AS anomaly_score
FROM $windows
WHERE window_end <= $final_watermark
