WITH ranking AS $ranking, models AS (SELECT * FROM model_versions),
points AS (
    SELECT *, CASE
        WHEN broker_time >= '2025-02-28 23:45' AND broker_time < '2025-03-01 00:15'
        THEN (SELECT model_version FROM ranking WHERE model_rank = 1)
        ELSE (SELECT min(model_version) FROM models)
    END AS promoted
    FROM $topic
)
SELECT partition_no, msg_offset, points.vehicle_id, points.promoted AS model_version,
    isolation_score, anomaly
FROM points
LEFT JOIN (SELECT * FROM $scored WHERE model_version = promoted) USING (partition_no, msg_offset)
