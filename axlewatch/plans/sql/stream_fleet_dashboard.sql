WITH source AS $topic
SELECT date_trunc('minute', window_end - INTERVAL 1 MICROSECOND) AS minute_start,
    count(*) AS all_windows, count(*) FILTER (alert) AS alert_windows,
    count(DISTINCT vehicle_id) FILTER (alert) AS alerting_vehicles,
    max(avg_vib) FILTER (isfinite(avg_vib)) AS peak_avg_vib
FROM $windows
WHERE minute_start + INTERVAL 1 MINUTE <= $final_watermark
GROUP BY ALL
