WITH dated AS (
    SELECT *, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
        unnest(['vehicle_month', 'fleet_day', 'fleet_month', 'fleet_all']) AS grain
    FROM $lake
    WHERE reading_date IS NOT NULL
)
SELECT grain, CASE grain WHEN 'vehicle_month' THEN vehicle_id END AS vehicle_id,
    CASE grain WHEN 'fleet_day' THEN reading_date WHEN 'fleet_all' THEN NULL ELSE month_start END
        AS period_start,
    count(*) AS readings, avg(temperature) FILTER (isfinite(temperature)) AS avg_temp,
    avg(vibration) FILTER (isfinite(vibration)) AS avg_vib, avg(rpm) AS avg_rpm
FROM dated
GROUP BY 1, 2, 3
