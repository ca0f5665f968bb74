SELECT vehicle_id, window_start, readings,
    CASE WHEN $usable THEN greatest(temperature / 120, vibration / 3, rpm / 6000) END AS custom_score
FROM (
    SELECT vehicle_id, date_trunc('minute', event_time) AS window_start, count(*) AS readings,
        avg(temperature) AS temperature, avg(vibration) AS vibration, avg(rpm) AS rpm
    FROM $lake
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
