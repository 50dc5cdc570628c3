WITH {{network_readings}}
SELECT station_id, parameter, zeit, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM readings GROUP BY 1, 2, 3 HAVING count(*) >= 2
