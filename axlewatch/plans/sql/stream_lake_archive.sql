SELECT nullif(vehicle_id, '') AS vehicle_id, "timestamp" AS time_text, temperature, vibration, rpm,
    location['lat'] AS lat, location['lon'] AS lon,
    CAST(cardinality(location) AS INT) AS location_size
FROM $topic
