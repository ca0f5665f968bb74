WITH dated AS $daily_vibration,
slopes AS (
    SELECT later.vehicle_id, median(
        (later.avg_vib_daily - earlier.avg_vib_daily) / (later.reading_date - earlier.reading_date)
    ) AS slope
    FROM dated AS earlier JOIN dated AS later
        ON later.vehicle_id = earlier.vehicle_id AND later.reading_date > earlier.reading_date
    GROUP BY ALL
)
SELECT vehicle_id, count(*) AS active_days, min(reading_date) AS first_date,
    max(reading_date) AS last_date,
    any_value(CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END) AS vib_per_day,
    median(avg_vib_daily) AS median_daily_vib
FROM dated JOIN slopes USING (vehicle_id)
GROUP BY ALL
