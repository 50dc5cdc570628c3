WITH o AS (
  SELECT station_id, lower(trim(parameter)) AS parameter, parameter AS raw, zeit, value,
         CASE WHEN NOT isnan(value) THEN value END AS v,
         CAST((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) AS d
  FROM observations
),
p AS (SELECT lower(trim(parameter)) AS parameter, valid_from FROM pollutants),
x AS (
  SELECT o.*, p.valid_from, p.parameter IS NOT NULL AS known,
         o.v IS NOT NULL AND p.valid_from IS NOT NULL AND o.d < p.valid_from AS masked
  FROM o LEFT JOIN p ON p.parameter = o.parameter
)
SELECT station_id, parameter, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT zeit, v FROM x x2
                                         WHERE x2.station_id = x.station_id AND x2.parameter = x.parameter)) AS n_repeated,
       count(*) FILTER (WHERE isnan(value)) AS n_nan, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE masked) AS n_masked, count(*) FILTER (WHERE NOT masked AND v < 0) AS n_negative,
       count(DISTINCT raw) AS n_raw_codes, bool_or(known) AS known
FROM x GROUP BY station_id, parameter
