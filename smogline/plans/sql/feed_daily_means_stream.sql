WITH {{feed_rows}},
l AS (
  SELECT station AS station_id, CAST((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) AS date, parameter, value
  FROM (SELECT station, zeit, pm10, pm2_5, o3, nox FROM streamed)
  UNPIVOT (value FOR parameter IN (pm10, pm2_5, o3, nox))
)
SELECT station_id, parameter, date, avg(value) AS mean, count(value) AS n FROM l
WHERE value IS NOT NULL GROUP BY 1, 2, 3
