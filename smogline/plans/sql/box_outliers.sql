WITH {{network_readings}}, {{box_samples}}
SELECT station_id, parameter, grain, bucket, period, value FROM fenced
WHERE value < lo_fence OR value > hi_fence
