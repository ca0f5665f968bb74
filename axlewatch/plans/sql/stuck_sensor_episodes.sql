WITH source AS (SELECT * FROM $lake WHERE vehicle_id IS NOT NULL AND isfinite(vibration)),
flat AS (
    SELECT vehicle_id, window_start, window_end, max(vibration) AS stuck_at,
        lag(window_end) OVER in_order AS previous_end,
        lag(max(vibration)) OVER in_order AS previous_value
    FROM $window_members
    GROUP BY vehicle_id, window_start, window_end
    HAVING count(*) >= 5 AND min(vibration) = max(vibration)
        AND max(event_time) >= min(event_time) + INTERVAL 4 SECONDS
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY window_start)
),
numbered AS (
    SELECT *, count(*) FILTER (window_start > previous_end OR stuck_at != previous_value) OVER (
        PARTITION BY vehicle_id ORDER BY window_start
    ) AS episode_no
    FROM flat
)
SELECT vehicle_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS flat_windows, max(stuck_at) AS stuck_at
FROM numbered
GROUP BY vehicle_id, episode_no
