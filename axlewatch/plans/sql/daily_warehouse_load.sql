WITH source AS $lake
SELECT * FROM $daily
