SELECT partition_no, count(*) AS messages, count(*) - count(payload) AS null_payloads,
    count(*) FILTER (regexp_matches(hex(payload), '^(..)*' || hex('vehicle_id'))) AS with_vehicle_id,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    hex(first(payload ORDER BY msg_offset)) AS first_payload_hex
FROM sensor_messages
GROUP BY ALL
