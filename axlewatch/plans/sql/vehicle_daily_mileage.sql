WITH fixes AS (
    SELECT DISTINCT ON (vehicle_id, event_time)
        vehicle_id, event_time, location['lat'] AS lat, location['lon'] AS lon
    FROM $lake
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND $has_position
    ORDER BY vehicle_id, event_time, lat, lon
),
steps AS (
    SELECT *, lag(lat) OVER in_order AS from_lat, lag(lon) OVER in_order AS from_lon,
        (epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_order) / 1e6 AS took
    FROM fixes
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY event_time)
),
legs AS (
    SELECT *,
        2 * 6371 * asin(sqrt(least(1, sin(radians(lat - from_lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(from_lat)) * sin(radians(lon - from_lon) / 2) ^ 2
        ))) AS km,
        CASE WHEN took <= 60 THEN km / took * 3600 > 200 END AS jump
    FROM steps
)
SELECT vehicle_id, CAST(event_time AS DATE) AS travel_date, count(*) AS fixes,
    count(*) FILTER (jump) AS jumps,
    coalesce(sum(km) FILTER (NOT jump), 0) AS distance_km,
    coalesce(sum(took) FILTER (NOT jump), 0) AS running_seconds
FROM legs
GROUP BY ALL
