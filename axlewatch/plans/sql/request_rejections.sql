SELECT DISTINCT request_id, CASE reason WHEN 'malformed' THEN 'body' ELSE field END AS field, reason
FROM $request_fields
WHERE reason IS NOT NULL
