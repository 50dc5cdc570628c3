WITH {{network_readings}}, {{box_samples}}
SELECT station_id, parameter, grain, bucket, period, date, zeit, value FROM samples
