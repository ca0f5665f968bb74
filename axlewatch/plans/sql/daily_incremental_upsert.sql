SELECT vehicle_id, reading_date, avg(temperature) AS avg_temp_daily,
    avg(vibration) AS avg_vib_daily, avg(rpm) AS avg_rpm_daily, count(*) AS readings_count,
    CASE count(msg_offset) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS change_kind
FROM ($lake UNION ALL BY NAME $topic)
GROUP BY ALL
