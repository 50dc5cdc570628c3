WITH {{network_readings}},
p AS (SELECT * FROM r WHERE value IS NOT NULL),
g AS (
  SELECT station_id, parameter, 'month_year' AS layout, CAST(month(d) AS INTEGER) AS x, CAST(year(d) AS INTEGER) AS y, value FROM p
  UNION ALL SELECT station_id, parameter, 'week_year', CAST(week(d) AS INTEGER), CAST(year(d) AS INTEGER), value FROM p
  UNION ALL SELECT station_id, parameter, 'day_month', CAST(day(d) AS INTEGER), CAST(month(d) AS INTEGER), value FROM p
  UNION ALL SELECT station_id, parameter, 'hour_month', CAST(hour(lt) AS INTEGER), CAST(month(d) AS INTEGER), value FROM p
)
SELECT station_id, parameter, layout, x, y, avg(value) AS mean FROM g GROUP BY 1, 2, 3, 4, 5
