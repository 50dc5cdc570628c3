WITH {{feed_rows}},
held AS (
  SELECT DISTINCT station, date_trunc('hour', zeit) AS hour
  FROM (SELECT station, zeit FROM measurements UNION ALL SELECT station, zeit FROM streamed)
),
following AS (SELECT station, hour, lead(hour) OVER (PARTITION BY station ORDER BY hour) AS next_hour FROM held),
offered AS (SELECT DISTINCT station, date_trunc('hour', zeit) AS hour FROM feed)
SELECT g.station, g.hour + INTERVAL 1 HOUR AS gap_from, g.next_hour - INTERVAL 1 HOUR AS gap_to,
       CAST(epoch(g.next_hour - g.hour) / 3600 - 1 AS BIGINT) AS n_hours, count(o.hour) AS n_fillable
FROM following g LEFT JOIN offered o ON o.station = g.station AND o.hour > g.hour AND o.hour < g.next_hour
WHERE g.next_hour > g.hour + INTERVAL 1 HOUR
GROUP BY g.station, g.hour, g.next_hour
