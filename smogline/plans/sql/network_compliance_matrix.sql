WITH {{network_readings}}, {{limits}}, {{exceedances}}
SELECT parameter, limit_name, year, count(*) AS stations_evaluated,
       count(*) FILTER (WHERE breached) AS stations_breached,
       100.0 * count(*) FILTER (WHERE breached) / count(*) AS share_breached
FROM report GROUP BY 1, 2, 3
