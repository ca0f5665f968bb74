WITH trained AS (
    SELECT unnest(['temperature', 'vibration', 'rpm']) AS measure,
        unnest([temperature, vibration, rpm]) AS x
    FROM features
    WHERE $usable
),
served AS (
    SELECT CAST(date_trunc('week', received_at) AS DATE) AS week_start,
        unnest(['temperature', 'vibration', 'rpm']) AS measure,
        unnest([temperature, vibration, rpm]) AS x
    FROM $valid_requests
),
bins AS (
    SELECT measure, k, if(k > 0, xs[(k * len(xs) + 9) // 10], '-Infinity') AS low,
        if(k < 9, xs[((k + 1) * len(xs) + 9) // 10], 'Infinity') AS high
    FROM (SELECT measure, list(x ORDER BY x) AS xs, unnest(range(10)) AS k FROM trained GROUP BY measure)
),
training_shares AS (
    SELECT measure, k, (count(*) FILTER (x > low AND x <= high) + 0.5) / (count(*) + 5) AS t
    FROM bins JOIN trained USING (measure)
    GROUP BY ALL
),
served_shares AS (
    SELECT week_start, measure, k, count(*) AS requests,
        (count(*) FILTER (x > low AND x <= high) + 0.5) / (count(*) + 5) AS s
    FROM bins JOIN served USING (measure)
    GROUP BY ALL
)
SELECT week_start, measure, requests, sum((s - t) * ln(s / t)) AS psi
FROM served_shares JOIN training_shares USING (measure, k)
GROUP BY ALL
