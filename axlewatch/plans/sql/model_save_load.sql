WITH points AS $valid_requests, models AS (SELECT * FROM model_versions),
sizes AS (
    SELECT model_version, count(*) AS trees, CAST(sum(len(nodes)) AS BIGINT) AS nodes
    FROM model_trees
    GROUP BY ALL
)
SELECT model_version, trees, nodes, sample_size, threshold, avg(isolation_score) AS mean_score,
    count(*) FILTER (anomaly) AS flagged_requests
FROM models JOIN sizes USING (model_version) LEFT JOIN $scored USING (model_version)
GROUP BY ALL
