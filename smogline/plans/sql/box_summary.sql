WITH {{network_readings}}, {{box_samples}}
SELECT station_id, parameter, grain, bucket, period, any_value(n) AS n, any_value(q1) AS q1,
       any_value(median) AS median, any_value(q3) AS q3,
       min(value) FILTER (WHERE value >= lo_fence) AS whisker_low,
       max(value) FILTER (WHERE value <= hi_fence) AS whisker_high
FROM fenced GROUP BY 1, 2, 3, 4, 5
