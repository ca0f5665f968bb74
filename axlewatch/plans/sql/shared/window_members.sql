-- Each timed row of "source", once for each of its two sliding windows.
SELECT *, window_start + INTERVAL 10 SECONDS AS window_end
FROM (
    SELECT *,
        time_bucket(INTERVAL 5 SECONDS, event_time) - to_seconds(unnest([0, 5])) AS window_start
    FROM source
    WHERE event_time IS NOT NULL
)
