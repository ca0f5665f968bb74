WITH source AS (SELECT * FROM $topic WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL)
SELECT vehicle_id, max(event_time) AS last_seen, last_seen + INTERVAL 60 SECONDS AS silent_at,
    count(*) AS readings
FROM $sessions
GROUP BY vehicle_id, session_no
HAVING silent_at <= $final_watermark
