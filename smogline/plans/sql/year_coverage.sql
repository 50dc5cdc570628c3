WITH {{network_readings}}
SELECT station_id, parameter, CAST(year(d) AS INTEGER) AS year,
       CAST(count(DISTINCT CASE WHEN value IS NOT NULL THEN month(d) END) AS INTEGER) AS n_months,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN month(d) END) >= 9 AS covered
FROM r GROUP BY 1, 2, 3
