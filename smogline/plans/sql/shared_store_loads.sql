WITH {{export_lines}}, {{feed_rows}},
from_store AS (
  SELECT DISTINCT station, zeit, CASE WHEN NOT isnan(pm10) THEN pm10 END AS pm10, CASE WHEN NOT isnan(pm2_5) THEN pm2_5 END AS pm2_5, CASE WHEN NOT isnan(o3) THEN o3 END AS o3, CASE WHEN NOT isnan(nox) THEN nox END AS nox
  FROM measurements
),
from_export AS (
  SELECT station, zeit, pm10, pm2_5, o3, CAST(NULL AS DOUBLE) AS nox FROM exported
  EXCEPT SELECT station, zeit, pm10, pm2_5, o3, nox FROM from_store
),
base AS (SELECT *, 'store' AS source FROM from_store UNION ALL SELECT *, 'export' AS source FROM from_export),
upto AS (SELECT station, max(zeit) AS last_zeit FROM base GROUP BY 1)
SELECT * FROM base
UNION ALL
SELECT f.station, f.zeit, f.pm10, f.pm2_5, f.o3, f.nox, 'feed' AS source
FROM feed f LEFT JOIN upto USING (station) WHERE last_zeit IS NULL OR f.zeit > last_zeit
