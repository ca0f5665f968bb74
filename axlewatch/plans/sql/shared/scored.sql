-- Each usable row of "points" once per row of "models", scored by walking every tree.
WITH RECURSIVE tree_nodes AS (
    SELECT model_version, tree_no, unnest(nodes, recursive := true)
    FROM model_trees SEMI JOIN models USING (model_version)
),
walk AS (
    SELECT *, 0 AS steps
    FROM (SELECT DISTINCT temperature, vibration, rpm FROM points WHERE $usable)
    JOIN tree_nodes ON node_no = 1
    UNION ALL
    SELECT temperature, vibration, rpm, child.*, steps + 1
    FROM walk JOIN tree_nodes AS child
        ON child.model_version = walk.model_version AND child.tree_no = walk.tree_no
        AND child.node_no = 2 * walk.node_no + CAST(
            CASE walk.feature WHEN 0 THEN temperature WHEN 1 THEN vibration ELSE rpm END
                > walk.split_value AS INT
        )
),
depths AS (
    SELECT n, CASE WHEN n <= 2 THEN n - 1 ELSE 2 * (ln(n - 1) + 0.5772156649) - 2 * (n - 1) / n END AS c
    FROM (SELECT row_count AS n FROM tree_nodes UNION SELECT sample_size FROM models)
),
paths AS (
    SELECT temperature, vibration, rpm, model_version,
        avg(CAST(steps + c AS DECIMAL(18, 13))) AS mean_length
    FROM walk JOIN depths ON n = row_count
    WHERE feature IS NULL
    GROUP BY ALL
)
SELECT points.*, model_version, pow(2, -mean_length / c) AS isolation_score,
    isolation_score > threshold AS anomaly
FROM points
JOIN paths USING (temperature, vibration, rpm)
JOIN models USING (model_version)
JOIN depths ON n = sample_size
