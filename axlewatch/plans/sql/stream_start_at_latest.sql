SELECT partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(DISTINCT vehicle_id) AS vehicles
FROM $topic
WHERE broker_time >= TIMESTAMP '2025-02-28 23:45:00'
GROUP BY ALL
