WITH {{network_readings}},
p AS (SELECT * FROM r WHERE value IS NOT NULL),
g AS (
  SELECT station_id, parameter, 'year' AS grain, CAST(CAST(date_trunc('year', d) AS DATE) + 181 AS TIMESTAMP) AS bucket, value FROM p
  UNION ALL SELECT station_id, parameter, 'month', CAST(CAST(date_trunc('month', d) AS DATE) + 14 AS TIMESTAMP), value FROM p
  UNION ALL SELECT station_id, parameter, 'week', CAST(d + CAST(3 - isodow(d) AS INTEGER) AS TIMESTAMP), value FROM p
  UNION ALL SELECT station_id, parameter, 'day', CAST(d AS TIMESTAMP), value FROM p
)
SELECT station_id, parameter, grain, bucket, avg(value) AS mean,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.95) AS p95
FROM g GROUP BY 1, 2, 3, 4
