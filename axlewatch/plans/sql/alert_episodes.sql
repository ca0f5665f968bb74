WITH source AS $lake,
alerts AS (
    SELECT *,
        window_start > lag(window_end) OVER (PARTITION BY vehicle_id ORDER BY window_start) AS apart
    FROM $windows
    WHERE alert AND vehicle_id IS NOT NULL
)
SELECT vehicle_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS alert_windows, max(avg_vib) AS peak_avg_vib
FROM (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY vehicle_id ORDER BY window_start) AS episode
    FROM alerts
)
GROUP BY vehicle_id, episode
