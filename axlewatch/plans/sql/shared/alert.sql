-- Aggregate: the group's mean vibration is above the limit.
coalesce(avg(vibration) > 3.000000001 AND NOT isnan(avg(vibration)), false)
