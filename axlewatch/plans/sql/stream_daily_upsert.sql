WITH source AS $topic
SELECT * FROM $daily
