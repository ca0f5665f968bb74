SELECT DISTINCT vehicle_id, event_time, temperature, vibration, rpm
FROM $topic
WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
