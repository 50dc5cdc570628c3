WITH {{network_readings}}, {{limits}}, {{exceedances}}
SELECT station_id, parameter, limit_name, CAST(sum(n_above) AS BIGINT) AS hours_above,
       count(*) FILTER (WHERE breached) AS years_breached, count(*) AS years_listed
FROM hourly GROUP BY 1, 2, 3
