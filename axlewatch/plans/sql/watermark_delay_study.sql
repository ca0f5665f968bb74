WITH source AS (
    SELECT *, max(event_time) OVER (
        ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM $topic
),
losses AS (
    SELECT delay_seconds, partition_no, msg_offset,
        count(*) FILTER (window_end <= newest_before - to_seconds(delay_seconds)) AS lost
    FROM (SELECT unnest([0, 5, 10, 30, 60, 300]) AS delay_seconds)
    LEFT JOIN $window_members ON true
    GROUP BY ALL
)
SELECT delay_seconds, count(msg_offset) FILTER (lost = 0) AS kept_both,
    count(*) FILTER (lost = 1) AS lost_one, count(*) FILTER (lost = 2) AS lost_both
FROM losses
GROUP BY ALL
