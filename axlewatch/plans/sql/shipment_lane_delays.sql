SELECT origin, destination, carrier, count(*) AS event_count,
    count(DISTINCT shipment_id) AS shipments, avg(actual_delay_minutes) AS avg_delay,
    quantile_cont(actual_delay_minutes, 0.9) AS p90_delay,
    avg(CAST(temperature_anomaly AS INT)) AS temperature_anomaly_rate
FROM shipment_events
GROUP BY ALL
