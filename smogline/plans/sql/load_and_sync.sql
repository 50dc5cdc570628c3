WITH {{feed_rows}},
wide AS (SELECT station, zeit, pm10, pm2_5, o3, nox FROM measurements UNION ALL SELECT * FROM synced),
long AS (
  SELECT station, zeit, parameter, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM wide UNPIVOT INCLUDE NULLS (value FOR parameter IN (pm10, pm2_5, o3, nox))
),
valid AS (SELECT lower(trim(parameter)) AS parameter, valid_from FROM pollutants),
rd AS (
  SELECT DISTINCT o.station, o.zeit, o.parameter,
         CASE WHEN NOT coalesce(CAST((o.zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) < v.valid_from, FALSE)
              THEN o.value END AS value
  FROM long o LEFT JOIN valid v ON o.parameter = v.parameter
)
SELECT station, zeit, parameter, value, CAST((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) AS date,
       CAST(year((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS INTEGER) AS year,
       CAST(month((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS INTEGER) AS month,
       CAST(hour((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS INTEGER) AS hour
FROM rd
