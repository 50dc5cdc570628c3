WITH {{network_readings}}
SELECT station_id, parameter, CAST(isodow(d) AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour,
       avg(value) AS mean, count(value) AS n
FROM r WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4
