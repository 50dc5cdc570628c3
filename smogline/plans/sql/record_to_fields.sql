WITH {{newest_rows}}
SELECT station, field, value FROM (
  SELECT station, 'station' AS field, CAST(station AS VARCHAR) AS value FROM newest
  UNION ALL SELECT station, 'zeit', strftime(zeit AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM newest
  UNION ALL SELECT station, 'pm10', CAST(pm10 AS VARCHAR) FROM newest
  UNION ALL SELECT station, 'pm2_5', CAST(pm2_5 AS VARCHAR) FROM newest
  UNION ALL SELECT station, 'o3', CAST(o3 AS VARCHAR) FROM newest
  UNION ALL SELECT station, 'nox', CAST(nox AS VARCHAR) FROM newest
)
