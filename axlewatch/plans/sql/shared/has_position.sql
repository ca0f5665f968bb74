-- The location is on the globe and not (0, 0).
coalesce(
    location['lat'] BETWEEN -90 AND 90 AND location['lon'] BETWEEN -180 AND 180
        AND NOT (location['lat'] = 0 AND location['lon'] = 0),
    false
)
