-- All three measures are finite.
coalesce(isfinite(temperature) AND isfinite(vibration) AND rpm IS NOT NULL, false)
