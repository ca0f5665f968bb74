SELECT vehicle_id, event_time, count(*) OVER span AS readings,
    avg(temperature) OVER span AS avg_temp, avg(vibration) OVER span AS avg_vib,
    avg(rpm) OVER span AS avg_rpm, max(vibration) OVER span AS max_vib
FROM $lake
WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND $usable
WINDOW span AS (
    PARTITION BY vehicle_id ORDER BY epoch_us(event_time)
    RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW
)
QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time) = 1
