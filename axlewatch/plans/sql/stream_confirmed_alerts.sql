WITH points AS $topic, models AS $current_model,
source AS (
    SELECT points.*, isolation_score, anomaly
    FROM points LEFT JOIN $scored USING (partition_no, msg_offset)
)
SELECT vehicle_id, window_start, avg(vibration) AS avg_vib, count(anomaly) AS scored_readings,
    count(*) FILTER (anomaly) AS model_flags, max(isolation_score) AS max_score,
    2 * model_flags > scored_readings AS confirmed
FROM $window_members
WHERE window_end <= $final_watermark
GROUP BY vehicle_id, window_start
HAVING $alert
