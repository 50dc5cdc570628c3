-- Each station's row with the latest zeit; ties go to the greatest values, missing lowest.
m AS (
  SELECT station, zeit,
         CASE WHEN NOT isnan(pm10) THEN pm10 END AS pm10, CASE WHEN NOT isnan(pm2_5) THEN pm2_5 END AS pm2_5,
         CASE WHEN NOT isnan(o3) THEN o3 END AS o3, CASE WHEN NOT isnan(nox) THEN nox END AS nox
  FROM measurements
),
newest AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY zeit DESC, pm10 DESC NULLS LAST,
                                 pm2_5 DESC NULLS LAST, o3 DESC NULLS LAST, nox DESC NULLS LAST) AS k
    FROM m) WHERE k = 1
)
