-- The instant that the column "timestamp" names.
CASE WHEN trim("timestamp", ' ') NOT LIKE '0000%' AND regexp_full_match(
    "timestamp",
    ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)? *'
)
THEN TRY_CAST(regexp_extract("timestamp", '[\d-]{10}(.[\d:]{8}(\.\d{1,6})?)?') AS TIMESTAMP)
    - to_hours(coalesce(TRY_CAST(regexp_extract("timestamp", '([+-]\d\d):', 1) AS INT), 0))
    - to_minutes(coalesce(TRY_CAST(regexp_extract("timestamp", '\+\d\d:(\d\d)', 1) AS INT), 0))
    + to_minutes(coalesce(TRY_CAST(regexp_extract("timestamp", '-\d\d:(\d\d)', 1) AS INT), 0))
END
