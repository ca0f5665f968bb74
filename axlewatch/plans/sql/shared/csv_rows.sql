-- The delivered CSV lines other than headers and blanks, typed if they are valid.
WITH content AS (
    SELECT file_id, line_no, regexp_replace(line, '\r\z', '') AS text,
        TRY_CAST(string_split(text, ',') AS DOUBLE[]) AS cells
    FROM feature_csv_lines
)
SELECT file_id, line_no,
    regexp_full_match(text, '((-?\d+(\.\d+)?)?,){2}(-?\d+(\.0+)?)?,(-?\d+(\.0+)?)?')
        AND coalesce(cells[3], 0) BETWEEN -2147483648 AND 2147483647
        AND coalesce(cells[4], 0) BETWEEN -2147483648 AND 2147483647 AS valid,
    CASE WHEN valid THEN cells[1] END AS temperature,
    CASE WHEN valid THEN cells[2] END AS vibration,
    CASE WHEN valid THEN CAST(cells[3] AS INT) END AS rpm,
    CASE WHEN valid THEN CAST(cells[4] AS INT) END AS is_anomaly
FROM content
WHERE text NOT IN ('', 'temperature,vibration,rpm,is_anomaly')
