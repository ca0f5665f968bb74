SELECT partition_no, msg_offset, vehicle_id, event_time, reading_date, temperature, vibration, rpm,
    location['lat'] AS lat, location['lon'] AS lon,
    CASE WHEN location IS NOT NULL
        THEN coalesce(array_to_string(list_sort(map_keys(location)), ','), '') END AS location_keys
FROM $topic
