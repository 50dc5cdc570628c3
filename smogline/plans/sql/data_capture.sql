WITH {{network_readings}},
h AS (SELECT DISTINCT station_id, parameter, zeit, d FROM r WHERE value IS NOT NULL)
SELECT station_id, parameter, CAST(year(d) AS INTEGER) AS year, count(*) AS hours_with_value,
       CAST((make_date(CAST(year(d) AS INTEGER) + 1, 1, 1) - make_date(CAST(year(d) AS INTEGER), 1, 1)) * 24 AS INTEGER) AS hours_in_year,
       100.0 * count(*) / ((make_date(CAST(year(d) AS INTEGER) + 1, 1, 1) - make_date(CAST(year(d) AS INTEGER), 1, 1)) * 24) AS capture_pct
FROM h GROUP BY station_id, parameter, year(d)
