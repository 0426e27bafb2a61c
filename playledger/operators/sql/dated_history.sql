-- The mart's history with its hours and days in UTC, whatever the time zone of the connection.
SELECT * REPLACE (make_timestamp(epoch_us(metric_hour)) AS metric_hour),
       make_timestamp(epoch_us(metric_hour))::DATE AS day
FROM metrics_history
