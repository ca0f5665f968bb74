WITH points AS (SELECT * FROM features), models AS (SELECT * FROM model_versions),
sorted AS (
    SELECT model_version, count(anomaly) AS scored_rows, count(*) FILTER (anomaly) AS flagged_before,
        list(isolation_score ORDER BY isolation_score) AS scores,
        (1 - CAST(any_value(contamination) AS DECIMAL(10, 9))) * (scored_rows - 1) AS place
    FROM models LEFT JOIN $scored USING (model_version)
    GROUP BY model_version
)
SELECT model_version, scored_rows, $interpolated AS new_threshold, flagged_before,
    len(list_filter(scores, lambda score: score > new_threshold)) AS flagged_after
FROM sorted
