WITH {{network_readings}},
p AS (SELECT * FROM r WHERE value IS NOT NULL),
g AS (
  SELECT station_id, parameter, 'year' AS grain, CAST(CAST(date_trunc('year', d) AS DATE) + 181 AS TIMESTAMP) AS bucket, value FROM p
  UNION ALL SELECT station_id, parameter, 'month', CAST(CAST(date_trunc('month', d) AS DATE) + 14 AS TIMESTAMP), value FROM p
  UNION ALL SELECT station_id, parameter, 'week', CAST(d + CAST(3 - isodow(d) AS INTEGER) AS TIMESTAMP), value FROM p
  UNION ALL SELECT station_id, parameter, 'day', CAST(d AS TIMESTAMP), value FROM p
  UNION ALL SELECT station_id, parameter, 'hour', date_trunc('hour', lt), value FROM p
),
t AS (SELECT station_id, parameter, grain, bucket, avg(value) AS mean FROM g GROUP BY 1, 2, 3, 4),
s AS (SELECT station_id, parameter, grain, count(*) AS n_buckets, avg(mean) AS mean, min(mean) AS min, max(mean) AS max
      FROM t GROUP BY 1, 2, 3)
SELECT s.station_id, s.parameter, s.grain, s.n_buckets, s.mean, s.min,
       min(t.bucket) FILTER (WHERE round(t.mean, 10) = round(s.min, 10)) AS min_bucket, s.max,
       min(t.bucket) FILTER (WHERE round(t.mean, 10) = round(s.max, 10)) AS max_bucket
FROM s JOIN t USING (station_id, parameter, grain)
GROUP BY s.station_id, s.parameter, s.grain, s.n_buckets, s.mean, s.min, s.max
