WITH {{feed_rows}}, {{limits}},
wide AS (SELECT station, zeit, pm10, pm2_5, o3, nox FROM measurements UNION ALL SELECT station, zeit, pm10, pm2_5, o3, nox FROM streamed),
long AS (
  SELECT DISTINCT station AS station_id, parameter, zeit, CAST((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) AS date, value
  FROM wide UNPIVOT (value FOR parameter IN (pm10, pm2_5, o3, nox)) WHERE NOT isnan(value)
),
readings AS (
  SELECT r.* FROM long r LEFT JOIN (SELECT lower(trim(parameter)) AS parameter, valid_from FROM pollutants) USING (parameter)
  WHERE valid_from IS NULL OR date >= valid_from
),
days AS (
  SELECT station_id, parameter, date, sum(CAST(round(value * 1000000) AS HUGEINT)) AS units, count(*) AS n
  FROM readings GROUP BY ALL
),
touched AS (SELECT DISTINCT station AS station_id, year((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS year FROM streamed),
judged AS (
  SELECT station_id, parameter, limit_name, year(date) AS year, allowed, date, units > CAST(round(threshold * 1000000) AS HUGEINT) * n AS above
  FROM days JOIN limits USING (parameter) WHERE field = 'datum' AND allowed IS NOT NULL
),
years AS (
  SELECT station_id, parameter, limit_name, year, allowed, list_sort(coalesce(list(date) FILTER (above), [])) AS above
  FROM judged JOIN touched USING (station_id, year) GROUP BY ALL
)
SELECT station_id, parameter, limit_name, CAST(year AS INTEGER) AS year, len(above) AS n_above, CAST(greatest(allowed - len(above), 0) AS BIGINT) AS n_left,
       len(above) > allowed AS breached, above[allowed + 1] AS breach_date
FROM years
