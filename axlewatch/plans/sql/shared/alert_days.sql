-- Per known vehicle and forecast day: whether it had an alert, and on how many days before.
WITH source AS (SELECT * FROM $lake WHERE vehicle_id IS NOT NULL),
alerts AS (
    SELECT DISTINCT vehicle_id, CAST(window_end - INTERVAL 1 MICROSECOND AS DATE) AS alert_date
    FROM $windows
    WHERE alert
),
known AS (
    SELECT vehicle_id, CAST(midnight AS DATE) AS forecast_date
    FROM (SELECT vehicle_id, min(event_time) AS first_seen FROM source GROUP BY ALL)
    JOIN generate_series(TIMESTAMP '2025-02-19', TIMESTAMP '2025-02-28', INTERVAL 1 DAY)
        AS calendar(midnight) ON first_seen < midnight
)
SELECT vehicle_id, forecast_date, count(*) FILTER (alert_date = forecast_date) > 0 AS alerted,
    count(*) FILTER (alert_date < forecast_date) AS earlier_alert_days
FROM known LEFT JOIN alerts USING (vehicle_id)
GROUP BY ALL
