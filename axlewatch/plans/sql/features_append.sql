SELECT id, temperature, vibration, rpm, is_anomaly FROM features
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM features) + row_number() OVER (ORDER BY file_id, line_no),
    temperature, vibration, rpm, is_anomaly
FROM $csv_rows
WHERE valid
