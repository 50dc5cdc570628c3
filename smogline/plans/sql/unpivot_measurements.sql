SELECT station AS station_id, zeit, parameter, CASE WHEN NOT isnan(value) THEN value END AS value
FROM (SELECT station, zeit, pm10, pm2_5, o3, nox FROM measurements)
UNPIVOT INCLUDE NULLS (value FOR parameter IN (pm10, pm2_5, o3, nox))
