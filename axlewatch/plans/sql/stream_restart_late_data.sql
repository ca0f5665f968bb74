WITH source AS (
    SELECT *, len(list_filter(
        CAST(['2025-02-28 23:45:00', '2025-03-01 00:00:00', '2025-03-01 00:15:00'] AS TIMESTAMP[]),
        lambda stop: broker_time >= stop
    )) AS run
    FROM $topic
),
runs AS (
    SELECT run,
        max(max(event_time)) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 SECONDS AS watermark
    FROM source
    GROUP BY run
)
SELECT vehicle_id, window_start, window_end, avg(temperature) AS avg_temp,
    avg(vibration) AS avg_vib, avg(rpm) AS avg_rpm, count(*) AS readings,
    CAST($alert AS DOUBLE) AS anomaly_score
FROM $window_members JOIN runs USING (run)
WHERE (watermark IS NULL OR window_end > watermark) AND window_end <= $final_watermark
GROUP BY ALL
