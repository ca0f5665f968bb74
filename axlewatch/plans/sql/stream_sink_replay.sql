WITH source AS $topic
SELECT vehicle_id, count(*) AS documents, count(*) FILTER (alert) AS alerts,
    min(window_start) AS first_window, max(window_start) AS last_window
FROM $windows
WHERE window_end <= $final_watermark
GROUP BY ALL
