-- Annual, daily and hourly compliance rows over r and limits.
annual AS (
  SELECT y.station_id, y.parameter, l.limit_name, y.year, y.mean, y.n, y.mean - l.threshold AS margin,
         y.su > CAST(round(l.threshold * 1000000) AS BIGINT) * y.n AS breached, l.threshold, l.allowed
  FROM (SELECT station_id, parameter, CAST(year(d) AS INTEGER) AS year, avg(value) AS mean,
               count(value) AS n, sum(CAST(round(value * 1000000) AS BIGINT)) AS su,
               count(DISTINCT CASE WHEN value IS NOT NULL THEN month(d) END) AS n_months
        FROM r GROUP BY 1, 2, 3) y
  JOIN limits l ON l.parameter = y.parameter AND l.field = 'jahr'
  WHERE y.n_months >= 9
),
days AS (
  SELECT station_id, parameter, d, avg(value) AS mean, sum(CAST(round(value * 1000000) AS BIGINT)) AS su,
         count(value) AS nv
  FROM r GROUP BY 1, 2, 3
),
daily AS (
  SELECT x.station_id, x.parameter, l.limit_name, CAST(year(x.d) AS INTEGER) AS year,
         count(*) FILTER (WHERE (x.nv > 0 AND x.su > CAST(round(l.threshold * 1000000) AS BIGINT) * x.nv)) AS n_above,
         count(*) - count(*) FILTER (WHERE (x.nv > 0 AND x.su > CAST(round(l.threshold * 1000000) AS BIGINT) * x.nv)) AS n_not_above,
         count(*) FILTER (WHERE x.mean IS NULL) AS n_missing,
         100.0 * count(*) FILTER (WHERE (x.nv > 0 AND x.su > CAST(round(l.threshold * 1000000) AS BIGINT) * x.nv)) / count(*) AS pct_above,
         CASE WHEN any_value(l.allowed) IS NULL THEN NULL
              ELSE count(*) FILTER (WHERE (x.nv > 0 AND x.su > CAST(round(l.threshold * 1000000) AS BIGINT) * x.nv)) > any_value(l.allowed) END AS breached,
         count(*) AS total, any_value(l.threshold) AS threshold, any_value(l.allowed) AS allowed
  FROM days x JOIN limits l ON l.parameter = x.parameter AND l.field = 'datum'
  GROUP BY 1, 2, 3, 4
),
hourly AS (
  SELECT x.station_id, x.parameter, l.limit_name, CAST(year(x.d) AS INTEGER) AS year,
         count(*) FILTER (WHERE x.value > l.threshold) AS n_above,
         count(*) - count(*) FILTER (WHERE x.value > l.threshold) AS n_not_above,
         count(*) FILTER (WHERE x.value IS NULL) AS n_missing,
         100.0 * count(*) FILTER (WHERE x.value > l.threshold) / count(*) AS pct_above,
         CASE WHEN any_value(l.allowed) IS NULL THEN NULL
              ELSE count(*) FILTER (WHERE x.value > l.threshold) > any_value(l.allowed) END AS breached,
         count(*) AS total, any_value(l.threshold) AS threshold, any_value(l.allowed) AS allowed
  FROM r x JOIN limits l ON l.parameter = x.parameter AND l.field = 'stunde'
  GROUP BY 1, 2, 3, 4
),
report AS (
  SELECT station_id, parameter, limit_name, 'year' AS basis, year, threshold, allowed, mean, n,
         CAST(NULL AS BIGINT) AS n_above, CAST(NULL AS BIGINT) AS n_not_above, CAST(NULL AS BIGINT) AS n_missing,
         CAST(NULL AS DOUBLE) AS pct_above, breached
  FROM annual
  UNION ALL
  SELECT station_id, parameter, limit_name, 'day', year, threshold, allowed, NULL, total, n_above, n_not_above,
         n_missing, pct_above, breached FROM daily
  UNION ALL
  SELECT station_id, parameter, limit_name, 'hour', year, threshold, allowed, NULL, total, n_above, n_not_above,
         n_missing, pct_above, breached FROM hourly
)
