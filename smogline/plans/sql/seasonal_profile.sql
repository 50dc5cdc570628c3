WITH {{network_readings}},
p AS (SELECT * FROM r WHERE value IS NOT NULL),
g AS (
  SELECT station_id, parameter, 'month' AS grain, CAST(month(d) AS INTEGER) AS period, value FROM p
  UNION ALL SELECT station_id, parameter, 'week', CAST(week(d) AS INTEGER), value FROM p
)
SELECT station_id, parameter, grain, period, avg(value) AS mean,
       CASE WHEN grain = 'month'
            THEN ['Jan', 'Feb', 'Mrz', 'Apr', 'Mai', 'Jun', 'Jul', 'Aug', 'Sep', 'Okt', 'Nov', 'Dez'][period] END AS month_label
FROM g GROUP BY 1, 2, 3, 4
