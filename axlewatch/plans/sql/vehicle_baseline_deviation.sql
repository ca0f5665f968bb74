SELECT * EXCLUDE (spread),
    CASE
        WHEN baseline_days < 3 OR spread < 1e-9 THEN NULL
        WHEN abs(avg_vib_daily - baseline_mean) <= 1e-9 THEN 0
        ELSE (avg_vib_daily - baseline_mean) / spread
    END AS z_score
FROM (
    SELECT *, CAST(count(*) OVER week_before AS INT) AS baseline_days,
        avg(avg_vib_daily) OVER week_before AS baseline_mean,
        stddev_samp(avg_vib_daily) OVER week_before AS spread
    FROM $daily_vibration
    WINDOW week_before AS (
        PARTITION BY vehicle_id ORDER BY reading_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
