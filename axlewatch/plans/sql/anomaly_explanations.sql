WITH typical AS (
    SELECT median(temperature) AS t, median(vibration) AS v, median(rpm) AS r
    FROM features
    WHERE $usable
),
points AS (
    SELECT request_id, replaced, if(replaced = 'temperature', t, temperature) AS temperature,
        if(replaced = 'vibration', v, vibration) AS vibration, if(replaced = 'rpm', r, rpm) AS rpm
    FROM (SELECT *, unnest(['none', 'temperature', 'vibration', 'rpm']) AS replaced FROM $valid_requests)
    JOIN typical ON t IS NOT NULL
),
models AS $current_model,
flagged AS (
    SELECT request_id, max(isolation_score) FILTER (replaced = 'none') AS own_score,
        max(isolation_score) FILTER (replaced = 'temperature') AS score_typical_temperature,
        max(isolation_score) FILTER (replaced = 'vibration') AS score_typical_vibration,
        max(isolation_score) FILTER (replaced = 'rpm') AS score_typical_rpm,
        min(isolation_score) FILTER (replaced <> 'none') AS lowest
    FROM $scored
    GROUP BY ALL
    HAVING bool_or(anomaly AND replaced = 'none')
)
SELECT request_id, own_score AS isolation_score, score_typical_temperature,
    score_typical_vibration, score_typical_rpm,
    CASE
        WHEN score_typical_temperature - lowest <= 1e-9 THEN 'temperature'
        WHEN score_typical_vibration - lowest <= 1e-9 THEN 'vibration'
        ELSE 'rpm'
    END AS main_measure
FROM flagged
