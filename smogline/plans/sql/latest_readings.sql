WITH {{newest_rows}},
valid AS (SELECT lower(trim(parameter)) AS parameter, valid_from FROM pollutants),
ok AS (SELECT n.station, n.zeit, v.parameter,
              v.valid_from IS NULL OR CAST((n.zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) >= v.valid_from AS keep
       FROM newest n CROSS JOIN valid v WHERE v.parameter IN ('pm10', 'pm2_5', 'o3', 'nox'))
SELECT n.station, n.zeit,
       CASE WHEN coalesce((SELECT keep FROM ok WHERE ok.station = n.station AND ok.parameter = 'pm10'), TRUE) THEN n.pm10 END AS pm10,
       CASE WHEN coalesce((SELECT keep FROM ok WHERE ok.station = n.station AND ok.parameter = 'pm2_5'), TRUE) THEN n.pm2_5 END AS pm2_5,
       CASE WHEN coalesce((SELECT keep FROM ok WHERE ok.station = n.station AND ok.parameter = 'o3'), TRUE) THEN n.o3 END AS o3,
       CASE WHEN coalesce((SELECT keep FROM ok WHERE ok.station = n.station AND ok.parameter = 'nox'), TRUE) THEN n.nox END AS nox
FROM newest n
