WITH source AS $topic
SELECT vehicle_id, window_start, window_end, avg_vib,
    CASE WHEN window_start < TIMESTAMP '2025-03-01 00:10:00' THEN 1 ELSE 2 END AS load_no
FROM $windows
WHERE alert
