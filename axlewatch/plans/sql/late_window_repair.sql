WITH source AS (SELECT *, broker_time < TIMESTAMP '2025-03-01' AS first_run FROM $topic),
members AS (
    SELECT *, coalesce(
        first_run
            OR window_end > (SELECT max(event_time) - INTERVAL 10 SECONDS FROM source WHERE first_run),
        true
    ) AS kept
    FROM $window_members
)
SELECT vehicle_id, window_start, count(*) FILTER (kept) AS live_readings, count(*) AS full_readings,
    coalesce(nullif(avg(vibration) FILTER (kept), 'NaN') > 3.000000001, false) AS live_alert,
    $alert AS full_alert
FROM members
GROUP BY ALL
HAVING live_readings < full_readings
