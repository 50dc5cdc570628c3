-- Cleaned readings of the observations: codes trimmed and lower-cased, NaN as
-- NULL, values before the parameter's valid_from (local date) as NULL,
-- identical rows once; lt/d are local (UTC+01:00) wall time and date.
obs_norm AS (
  SELECT station_id, lower(trim(parameter)) AS parameter, zeit,
         CASE WHEN NOT isnan(value) THEN value END AS value
  FROM observations
),
valid AS (SELECT lower(trim(parameter)) AS parameter, valid_from FROM pollutants),
readings AS (
  SELECT DISTINCT o.station_id, o.parameter, o.zeit,
         CASE WHEN NOT coalesce(CAST((o.zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) < v.valid_from, FALSE)
              THEN o.value END AS value
  FROM obs_norm o LEFT JOIN valid v ON o.parameter = v.parameter
),
r AS (
  SELECT station_id, parameter, zeit, value,
         (zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS lt,
         CAST((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) AS d
  FROM readings
)
