WITH {{network_readings}}
SELECT station_id, zeit, parameter, value, CAST(year(d) AS INTEGER) AS year FROM r
