-- The leading date of the column "timestamp".
CASE WHEN trim("timestamp", ' ') NOT LIKE '0000%'
    AND regexp_full_match("timestamp", '(?s) *\d{4}-\d\d-\d\d([T ].*)?')
THEN TRY_CAST(left(trim("timestamp", ' '), 10) AS DATE)
END
