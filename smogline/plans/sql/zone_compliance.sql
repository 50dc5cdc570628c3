WITH {{network_readings}}, {{limits}}, {{exceedances}},
z AS (SELECT station_id, lower(trim(zone)) AS zone FROM stations)
SELECT z.zone, x.parameter, x.limit_name, x.year, count(*) AS stations_evaluated,
       count(*) FILTER (WHERE x.breached) AS stations_breached,
       100.0 * count(*) FILTER (WHERE x.breached) / count(*) AS share_breached
FROM report x LEFT JOIN z ON z.station_id = x.station_id
GROUP BY 1, 2, 3, 4
