SELECT CAST(floor(100 * location['lat']) AS INT) AS cell_lat,
    CAST(floor(100 * location['lon']) AS INT) AS cell_lon,
    count(*) AS readings, avg(vibration) AS avg_vib,
    count(*) FILTER (vibration > 3) AS high_readings, count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT vehicle_id) FILTER (vibration > 3) AS high_vehicles
FROM raw_readings
WHERE $has_position AND isfinite(vibration)
GROUP BY ALL
