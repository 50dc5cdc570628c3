WITH {{network_readings}}
SELECT station_id, parameter, d AS date,
       min(value) AS min, max(value) AS max, avg(value) AS mean, stddev_samp(value) AS std, count(value) AS n,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99
FROM r WHERE value IS NOT NULL GROUP BY 1, 2, 3
