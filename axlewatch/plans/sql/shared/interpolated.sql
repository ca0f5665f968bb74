-- The value of the sorted list "scores" at the fractional "place", counted from 0.
scores[CAST(floor(place) AS BIGINT) + 1] + (place - floor(place))
    * (scores[CAST(ceil(place) AS BIGINT) + 1] - scores[CAST(floor(place) AS BIGINT) + 1])
