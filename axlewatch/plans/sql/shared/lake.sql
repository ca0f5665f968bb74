-- The raw readings with their event time and text date.
SELECT *, $event_time AS event_time, $text_date AS reading_date FROM raw_readings
