-- One row per request and required field, with its number or the reason it has none.
SELECT request_id, make_timestamp(epoch_us(received_at)) AS received_at, field, number,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN (doc ->> field) IS NULL THEN 'missing'
        WHEN number IS NULL OR NOT isfinite(number) THEN 'not_number'
        WHEN field = 'rpm' AND (number <> floor(number) OR TRY_CAST(number AS INT) IS NULL)
            THEN 'not_integer'
    END AS reason
FROM (
    SELECT *, CASE WHEN regexp_full_match(doc ->> field, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        THEN TRY_CAST(doc ->> field AS DOUBLE) END AS number
    FROM (
        SELECT *, TRY_CAST(body AS JSON) AS doc, unnest(['temperature', 'vibration', 'rpm']) AS field
        FROM predict_requests
    )
)
