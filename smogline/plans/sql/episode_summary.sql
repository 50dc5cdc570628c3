WITH {{network_readings}}, {{limits}},
days AS (SELECT station_id, parameter, d, avg(value) AS mean, sum(CAST(round(value * 1000000) AS BIGINT)) AS su,
                count(value) AS nv FROM r GROUP BY 1, 2, 3),
above AS (
  SELECT x.station_id, x.parameter, l.limit_name, x.d,
         x.d - CAST(row_number() OVER (PARTITION BY x.station_id, x.parameter, l.limit_name ORDER BY x.d) AS INTEGER) AS run
  FROM days x JOIN limits l ON l.parameter = x.parameter AND l.field = 'datum'
  WHERE x.nv > 0 AND x.su > CAST(round(l.threshold * 1000000) AS BIGINT) * x.nv
),
episodes AS (
  SELECT station_id, parameter, limit_name, min(d) AS first_date, count(*) AS n_days
  FROM above GROUP BY station_id, parameter, limit_name, run
)
SELECT station_id, parameter, limit_name, CAST(year(first_date) AS INTEGER) AS year, count(*) AS n_episodes,
       max(n_days) AS longest_days, CAST(sum(n_days) AS BIGINT) AS days_in_episodes
FROM episodes GROUP BY 1, 2, 3, 4
