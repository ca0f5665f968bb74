WITH archived AS (
    SELECT vehicle_id, reading_date, temperature, vibration, rpm, true AS before_expiry FROM $lake
    UNION ALL
    SELECT vehicle_id, reading_date, temperature, vibration, rpm, broker_time < '2025-03-01'
    FROM $topic
)
SELECT nullif(vehicle_id, '') AS vehicle_id, reading_date, avg(temperature) AS avg_temp_daily,
    avg(vibration) AS avg_vib_daily, avg(rpm) AS avg_rpm_daily, count(*) AS readings_count,
    count(*) - count(*) FILTER (before_expiry AND reading_date < '2025-02-15') AS lake_readings
FROM archived
GROUP BY 1, 2
