-- The shipment messages, decoded.
WITH typed AS (
    SELECT partition_no, msg_offset,
        doc ->> 'shipment_id' AS shipment_id,
        doc ->> 'timestamp' AS "timestamp",
        doc ->> 'origin' AS origin,
        doc ->> 'destination' AS destination,
        doc ->> 'carrier' AS carrier,
        CASE WHEN json_type(doc, 'estimated_delivery_days') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'estimated_delivery_days' AS INT) END AS estimated_delivery_days,
        CASE WHEN json_type(doc, 'actual_delay_minutes') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'actual_delay_minutes' AS INT) END AS actual_delay_minutes,
        doc ->> 'risk_factor' AS risk_factor,
        CASE WHEN json_type(doc, 'temperature_anomaly') = 'BOOLEAN'
            THEN CAST(doc ->> 'temperature_anomaly' AS BOOLEAN) END AS temperature_anomaly
    FROM (SELECT *, $payload_object AS doc FROM shipment_messages)
)
SELECT *, $event_time AS event_time FROM typed
