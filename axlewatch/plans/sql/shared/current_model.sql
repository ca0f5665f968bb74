-- The highest registered version.
SELECT * FROM model_versions ORDER BY model_version DESC LIMIT 1
