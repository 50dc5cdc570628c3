WITH {{network_readings}}, {{limits}}, {{exceedances}}
SELECT station_id, parameter, limit_name, min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (WHERE breached) AS years_breached
FROM annual GROUP BY 1, 2, 3
