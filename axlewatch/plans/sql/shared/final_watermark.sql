-- Ten seconds before the newest event time of "source", in whole milliseconds.
SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 10 SECONDS FROM source
