SELECT vehicle_id, count(*) AS timed, count(*) FILTER (lag_us < 0) AS ahead,
    count(*) FILTER (lag_us > 10000000) AS over_10s,
    min(lag_us) AS min_lag_us, max(lag_us) AS max_lag_us
FROM (SELECT vehicle_id, epoch_us(broker_time) - epoch_us(event_time) AS lag_us FROM $topic)
WHERE lag_us IS NOT NULL
GROUP BY ALL
