SELECT shipment_id, event_time, actual_delay_minutes, risk_factor, carrier,
    count(*) OVER (PARTITION BY shipment_id) AS event_count
FROM ((SELECT *, $event_time AS event_time FROM shipment_events) UNION ALL BY NAME $shipment_topic)
WHERE shipment_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY event_time DESC, actual_delay_minutes DESC NULLS LAST, risk_factor DESC NULLS LAST,
        carrier DESC NULLS LAST
)
