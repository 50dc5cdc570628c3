WITH {{network_readings}},
g AS (
  SELECT 'year' AS grain, station_id, parameter, CAST(date_trunc('year', d) AS DATE) AS bucket, value FROM r WHERE year(d) BETWEEN 2015 AND 2019
  UNION ALL SELECT 'month', station_id, parameter, CAST(date_trunc('month', d) AS DATE), value FROM r WHERE year(d) = 2018
  UNION ALL SELECT 'day', station_id, parameter, d, value FROM r WHERE d BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
)
SELECT grain, station_id, parameter, bucket,
       min(value) AS min, max(value) AS max, avg(value) AS mean, stddev_samp(value) AS std, count(value) AS n,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99
FROM g WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4
