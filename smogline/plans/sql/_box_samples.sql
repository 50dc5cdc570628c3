-- Box-plot samples: daily means for year, month, week; hourly values otherwise.
p AS (SELECT * FROM r WHERE value IS NOT NULL),
daily_means AS (SELECT station_id, parameter, d AS date, avg(value) AS value FROM p GROUP BY 1, 2, 3),
samples AS (
  SELECT station_id, parameter, 'year' AS grain, CAST(date_trunc('year', date) AS DATE) + 181 AS bucket,
         CAST(NULL AS INTEGER) AS period, date, CAST(NULL AS TIMESTAMPTZ) AS zeit, value FROM daily_means
  UNION ALL SELECT station_id, parameter, 'month', NULL, CAST(month(date) AS INTEGER), date, NULL, value FROM daily_means
  UNION ALL SELECT station_id, parameter, 'week', NULL, CAST(week(date) AS INTEGER), date, NULL, value FROM daily_means
  UNION ALL SELECT station_id, parameter, 'year_month', CAST(date_trunc('month', d) AS DATE) + 14, NULL, NULL, zeit, value FROM p
  UNION ALL SELECT station_id, parameter, 'year_week', d + CAST(3 - isodow(d) AS INTEGER), NULL, NULL, zeit, value FROM p
),
boxes AS (
  SELECT station_id, parameter, grain, bucket, period, count(*) AS n,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM samples GROUP BY 1, 2, 3, 4, 5
),
fenced AS (
  SELECT s.*, b.n, b.q1, b.median, b.q3,
         (b.q1 - 1.5 * (b.q3 - b.q1)) - greatest(abs(b.q1 - 1.5 * (b.q3 - b.q1)), 1.0) * 1e-9 AS lo_fence,
         (b.q3 + 1.5 * (b.q3 - b.q1)) + greatest(abs(b.q3 + 1.5 * (b.q3 - b.q1)), 1.0) * 1e-9 AS hi_fence
  FROM samples s JOIN boxes b
    ON s.station_id = b.station_id AND s.parameter = b.parameter AND s.grain = b.grain
   AND s.bucket IS NOT DISTINCT FROM b.bucket AND s.period IS NOT DISTINCT FROM b.period
)
