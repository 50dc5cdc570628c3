WITH {{network_readings}},
y AS (
  SELECT station_id, parameter, CAST(year(d) AS INTEGER) AS year, avg(value) AS mean, count(*) AS n,
         CAST(count(DISTINCT month(d)) AS INTEGER) AS n_months, count(DISTINCT date_trunc('hour', lt)) AS hours,
         24 * (make_date(year(d) + 1, 1, 1) - make_date(year(d), 1, 1)) AS in_year
  FROM r WHERE value IS NOT NULL GROUP BY station_id, parameter, year(d)
)
SELECT station_id, parameter, year, mean, n, n_months, n_months >= 9 AS covered,
       100.0 * hours / in_year AS capture_pct, 10 * hours >= 9 * in_year AS reportable
FROM y
