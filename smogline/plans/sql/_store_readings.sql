-- Cleaned readings of the stored wide table, one per stored column.
store_long AS (
  SELECT station AS station_id, zeit, parameter, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM (SELECT station, zeit, pm10, pm2_5, o3, nox FROM measurements)
  UNPIVOT INCLUDE NULLS (value FOR parameter IN (pm10, pm2_5, o3, nox))
),
valid AS (SELECT lower(trim(parameter)) AS parameter, valid_from FROM pollutants),
readings AS (
  SELECT DISTINCT o.station_id, o.parameter, o.zeit,
         CASE WHEN NOT coalesce(CAST((o.zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) < v.valid_from, FALSE)
              THEN o.value END AS value
  FROM store_long o LEFT JOIN valid v ON o.parameter = v.parameter
),
r AS (
  SELECT station_id, parameter, zeit, value,
         (zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS lt,
         CAST((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) AS d
  FROM readings
)
