WITH {{network_readings}}
SELECT parameter, CAST(year(d) AS INTEGER) AS year, count(value) AS n, avg(value) AS mean,
       min(value) AS min, max(value) AS max,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM r WHERE value IS NOT NULL GROUP BY 1, 2
