-- The sliding windows of "source" per vehicle.
SELECT vehicle_id, window_start, window_end, avg(temperature) AS avg_temp,
    avg(vibration) AS avg_vib, avg(rpm) AS avg_rpm, count(*) AS readings, $alert AS alert
FROM $window_members
GROUP BY ALL
