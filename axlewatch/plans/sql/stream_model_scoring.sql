WITH points AS $topic, models AS $current_model
SELECT partition_no, msg_offset, points.vehicle_id, points.event_time, isolation_score, anomaly
FROM points LEFT JOIN $scored USING (partition_no, msg_offset)
