SELECT date_trunc('hour', event_time) AS hour_start, risk_factor, count(*) AS event_count,
    avg(actual_delay_minutes) AS avg_delay, max(actual_delay_minutes) AS max_delay,
    count(*) FILTER (temperature_anomaly) AS temperature_anomalies
FROM $shipment_topic
WHERE event_time IS NOT NULL
GROUP BY ALL
