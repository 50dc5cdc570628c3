WITH {{export_lines}}, {{feed_rows}},
last_export AS (SELECT station, max(zeit) AS hwm FROM exported GROUP BY 1)
SELECT station, zeit, pm10, pm2_5, o3, CAST(NULL AS DOUBLE) AS nox FROM exported
UNION ALL
SELECT f.station, f.zeit, f.pm10, f.pm2_5, f.o3, f.nox
FROM feed f JOIN (SELECT DISTINCT station_id AS station FROM export_lines) s USING (station)
LEFT JOIN last_export e USING (station)
WHERE e.hwm IS NULL OR f.zeit > e.hwm
