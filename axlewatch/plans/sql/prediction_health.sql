WITH points AS $valid_requests, models AS $current_model
SELECT date_trunc('hour', make_timestamp(epoch_us(predict_requests.received_at))) AS hour_start,
    count(*) AS requests, count(*) - count(anomaly) AS rejected,
    count(*) FILTER (anomaly) AS anomalies, avg(CAST(anomaly AS INT)) AS anomaly_rate,
    avg(isolation_score) AS mean_score
FROM predict_requests LEFT JOIN $scored USING (request_id)
GROUP BY ALL
