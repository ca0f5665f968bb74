-- The valid requests with their measures.
SELECT request_id, received_at,
    max(number) FILTER (field = 'temperature') AS temperature,
    max(number) FILTER (field = 'vibration') AS vibration,
    max(number) FILTER (field = 'rpm') AS rpm
FROM $request_fields
GROUP BY ALL
HAVING count(reason) = 0
