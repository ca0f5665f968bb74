WITH source AS $lake,
weeks AS (
    SELECT CAST(date_trunc('week', window_start) AS DATE) AS week_start, vehicle_id,
        count(*) FILTER (alert) AS alert_windows, count(*) AS all_windows
    FROM $windows
    WHERE vehicle_id IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
    CAST(row_number() OVER (PARTITION BY week_start ORDER BY alert_windows DESC, vehicle_id) AS INT)
        AS vehicle_rank,
    vehicle_id, alert_windows, all_windows, alert_windows / all_windows AS alert_share
FROM weeks
WHERE alert_windows > 0
QUALIFY vehicle_rank <= 5
