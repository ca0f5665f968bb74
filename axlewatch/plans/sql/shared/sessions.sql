-- The rows of "source", numbered by session: a gap of over a minute starts a vehicle's next one.
SELECT *, count(*) FILTER (gap_us > 60000000) OVER (
    PARTITION BY vehicle_id ORDER BY event_time
) AS session_no
FROM (
    SELECT *, epoch_us(event_time)
        - lag(epoch_us(event_time)) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS gap_us
    FROM source
)
