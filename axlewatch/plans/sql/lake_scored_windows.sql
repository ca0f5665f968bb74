WITH source AS $lake
SELECT * EXCLUDE (alert), CAST(alert AS DOUBLE) AS anomaly_score FROM $windows
