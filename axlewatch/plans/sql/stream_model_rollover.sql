WITH models AS (SELECT * FROM model_versions),
points AS (
    SELECT *, (
        SELECT max(model_version) FROM models WHERE epoch_us(registered_at) <= epoch_us(received_at)
    ) AS in_force
    FROM $valid_requests
)
SELECT request_id, model_version, isolation_score, anomaly
FROM points LEFT JOIN (SELECT * FROM $scored WHERE model_version = in_force) USING (request_id)
