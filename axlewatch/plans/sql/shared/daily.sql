-- The daily table of "source".
SELECT vehicle_id, reading_date, avg(temperature) AS avg_temp_daily,
    avg(vibration) AS avg_vib_daily, avg(rpm) AS avg_rpm_daily, count(*) AS readings_count
FROM source
GROUP BY ALL
