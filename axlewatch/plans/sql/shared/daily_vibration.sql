-- The mean finite vibration per known vehicle and date.
SELECT vehicle_id, reading_date, avg(vibration) AS avg_vib_daily
FROM $lake
WHERE vehicle_id IS NOT NULL AND reading_date IS NOT NULL AND isfinite(vibration)
GROUP BY ALL
