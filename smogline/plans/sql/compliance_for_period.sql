-- The report over readings of the period alone; only the annual rows' coverage looks at whole years.
WITH {{network_readings}}, {{limits}},
whole AS (
  SELECT station_id, parameter, year(d) AS year FROM r WHERE value IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(DISTINCT month(d)) >= 9
),
p AS (SELECT * FROM r WHERE d BETWEEN DATE '2016-07-01' AND DATE '2020-06-30'),
units AS (
  SELECT 'jahr' AS field, p.station_id, p.parameter, year(p.d) AS year, avg(value) AS mean, count(value) AS nv, count(*) AS nr
  FROM p SEMI JOIN whole w ON w.station_id = p.station_id AND w.parameter = p.parameter AND w.year = year(p.d)
  GROUP BY 2, 3, 4 HAVING count(value) > 0
  UNION ALL SELECT 'datum', station_id, parameter, year(d), round(avg(value), 9), count(value), 1 FROM p GROUP BY station_id, parameter, d
  UNION ALL SELECT 'stunde', station_id, parameter, year(d), value, count(value), 1 FROM p GROUP BY station_id, parameter, d, zeit, value
),
counted AS (
  SELECT u.station_id, u.parameter, l.limit_name, l.field, CAST(u.year AS INTEGER) AS year, l.threshold, l.allowed,
         any_value(u.mean) AS mean, any_value(u.nv) AS nv, count(*) AS total,
         count(*) FILTER (WHERE u.mean > l.threshold) AS above, count(*) FILTER (WHERE u.mean IS NULL) AS missing
  FROM units u JOIN limits l ON l.parameter = u.parameter AND l.field = u.field GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT station_id, parameter, limit_name, CASE field WHEN 'jahr' THEN 'year' WHEN 'datum' THEN 'day' ELSE 'hour' END AS basis,
       year, threshold, allowed, CASE WHEN field = 'jahr' THEN mean END AS mean, CASE WHEN field = 'jahr' THEN nv ELSE total END AS n,
       CASE WHEN field <> 'jahr' THEN above END AS n_above, CASE WHEN field <> 'jahr' THEN total - above END AS n_not_above,
       CASE WHEN field <> 'jahr' THEN missing END AS n_missing, CASE WHEN field <> 'jahr' THEN 100.0 * above / total END AS pct_above,
       CASE WHEN field = 'jahr' THEN mean > threshold ELSE above > allowed END AS breached
FROM counted
