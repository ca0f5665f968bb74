-- The column "payload" as JSON if it is an object, else null.
CASE WHEN json_type(TRY_CAST(try(decode(payload)) AS JSON)) = 'OBJECT'
THEN TRY_CAST(try(decode(payload)) AS JSON)
END
