WITH outcomes AS (
    SELECT limit_tenths, count(*) FILTER (flagged AND is_anomaly = 1) AS true_positives,
        count(*) FILTER (flagged AND is_anomaly = 0) AS false_positives,
        count(*) FILTER (NOT flagged AND is_anomaly = 1) AS false_negatives
    FROM (
        SELECT *, coalesce(vibration > limit_tenths / 10 AND NOT isnan(vibration), false) AS flagged
        FROM (SELECT CAST(unnest(range(10, 51)) AS INT) AS limit_tenths) LEFT JOIN features ON true
    )
    GROUP BY ALL
)
SELECT * FROM $quality
