SELECT vehicle_id, event_time, temperature, vibration, rpm, location['lat'] AS lat,
    location['lon'] AS lon, count(*) OVER (PARTITION BY vehicle_id) AS readings
FROM $topic
WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY vehicle_id ORDER BY event_time DESC, partition_no DESC, msg_offset DESC
)
