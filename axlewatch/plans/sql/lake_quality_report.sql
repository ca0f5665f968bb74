SELECT vehicle_id, count(*) AS readings,
    count(*) - count(DISTINCT ("timestamp", temperature, vibration, rpm)) AS repeats,
    count(*) - count(event_time) AS no_event_time,
    count(*) FILTER (NOT $usable) AS unusable,
    count(*) FILTER (
        (isfinite(temperature) AND temperature NOT BETWEEN 70 AND 120)
        OR (isfinite(vibration) AND vibration NOT BETWEEN 0.1 AND 5.0)
        OR rpm NOT BETWEEN 500 AND 6000
    ) AS out_of_range,
    count(*) FILTER (NOT $has_position) AS no_position
FROM $lake
GROUP BY ALL
