WITH source AS (SELECT * FROM $lake WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL)
SELECT vehicle_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS readings, avg(vibration) FILTER (isfinite(vibration)) AS avg_vib,
    count(*) FILTER (isfinite(vibration) AND vibration > 3) AS high_readings,
    max(gap_us) FILTER (gap_us > 60000000) AS gap_before_us
FROM $sessions
GROUP BY vehicle_id, session_no
