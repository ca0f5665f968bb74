SELECT partition_no, msg_offset, shipment_id, event_time, origin, destination, carrier,
    estimated_delivery_days, actual_delay_minutes, risk_factor, temperature_anomaly
FROM $shipment_topic
