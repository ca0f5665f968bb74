WITH points AS $valid_requests, models AS (SELECT * FROM model_versions), verdicts AS $scored
SELECT older.model_version AS old_version, newer.model_version AS new_version,
    count(*) FILTER (a.anomaly AND b.anomaly) AS both_flag,
    count(*) FILTER (a.anomaly AND NOT b.anomaly) AS only_old,
    count(*) FILTER (NOT a.anomaly AND b.anomaly) AS only_new,
    count(*) FILTER (NOT a.anomaly AND NOT b.anomaly) AS neither,
    avg(abs(a.isolation_score - b.isolation_score)) AS mean_abs_change
FROM models AS older
JOIN models AS newer ON older.model_version < newer.model_version
LEFT JOIN verdicts AS a ON a.model_version = older.model_version
LEFT JOIN verdicts AS b ON b.model_version = newer.model_version AND b.request_id = a.request_id
GROUP BY ALL
