WITH points AS (SELECT DISTINCT temperature, vibration, rpm FROM raw_readings),
models AS $current_model
SELECT vehicle_id, reading_date, count(*) AS readings, count(anomaly) AS scored_readings,
    count(*) FILTER (anomaly) AS model_flags, count(anomaly) FILTER (vibration > 3) AS rule_flags,
    count(*) FILTER (anomaly AND vibration > 3) AS both_flags,
    avg(isolation_score) AS mean_score, max(isolation_score) AS max_score
FROM $lake LEFT JOIN $scored USING (temperature, vibration, rpm)
GROUP BY ALL
