-- The sensor messages, decoded.
WITH parsed AS (
    SELECT partition_no, msg_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, payload,
        $payload_object AS doc, '-?[\d.eE+-]+|"?(NaN|-?Infinity)"?' AS number
    FROM sensor_messages
),
typed AS (
    SELECT * EXCLUDE (number),
        doc ->> 'vehicle_id' AS vehicle_id,
        doc ->> 'timestamp' AS "timestamp",
        CASE WHEN regexp_full_match(doc -> 'temperature', number)
            THEN CAST(doc ->> 'temperature' AS DOUBLE) END AS temperature,
        CASE WHEN regexp_full_match(doc -> 'vibration', number)
            THEN CAST(doc ->> 'vibration' AS DOUBLE) END AS vibration,
        CASE WHEN json_type(doc, 'rpm') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'rpm' AS INT) END AS rpm,
        CASE WHEN json_type(doc, 'location') = 'OBJECT' AND len(list_filter(
            json_extract(doc, '$.location.*'),
            lambda entry: NOT regexp_full_match(entry, 'null|' || number)
        )) = 0 THEN CAST(doc -> 'location' AS MAP(VARCHAR, DOUBLE)) END AS location
    FROM parsed
)
SELECT *, $event_time AS event_time, $text_date AS reading_date FROM typed
