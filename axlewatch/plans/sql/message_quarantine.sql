SELECT partition_no, msg_offset,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN (temperature IS NULL AND (doc ->> 'temperature') IS NOT NULL)
            OR (vibration IS NULL AND (doc ->> 'vibration') IS NOT NULL)
            OR (rpm IS NULL AND (doc ->> 'rpm') IS NOT NULL)
            OR (location IS NULL AND (doc ->> 'location') IS NOT NULL) THEN 'mistyped'
        WHEN coalesce(vehicle_id, '') = '' THEN 'no_vehicle'
        WHEN event_time IS NULL THEN 'no_event_time'
    END AS reason,
    CAST(octet_length(payload) AS INT) AS payload_bytes
FROM $topic
WHERE reason IS NOT NULL
