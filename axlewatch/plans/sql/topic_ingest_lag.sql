WITH minutes AS (
    SELECT partition_no, date_trunc('minute', broker_time) AS minute_start, count(*) AS messages,
        count(lag_us) AS timed, list(lag_us ORDER BY lag_us) FILTER (lag_us IS NOT NULL) AS lags,
        count(*) FILTER (lag_us > 10000000) AS over_10s
    FROM (SELECT *, epoch_us(broker_time) - epoch_us(event_time) AS lag_us FROM $topic)
    GROUP BY ALL
)
SELECT partition_no, minute_start, messages, timed, lags[(timed + 1) // 2] AS p50_lag_us,
    lags[(95 * timed + 99) // 100] AS p95_lag_us, lags[timed] AS max_lag_us, over_10s
FROM minutes
