SELECT vehicle_id, event_time, temperature, vibration, rpm, location['lat'] AS lat,
    location['lon'] AS lon
FROM $lake
WHERE vehicle_id = 'unit-000000'
    AND event_time >= TIMESTAMP '2025-02-03' AND event_time < TIMESTAMP '2025-02-17'
