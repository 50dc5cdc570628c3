-- Daily means of window dates compared with the strictest daily limit.
dl AS (SELECT parameter, min(threshold) AS daily_limit FROM limits WHERE field = 'datum' GROUP BY 1),
dm AS (SELECT station_id, parameter, d AS date, avg(value) AS mean,
              sum(CAST(round(value * 1000000) AS BIGINT)) AS su, count(value) AS nv FROM r
       WHERE d IN (SELECT date FROM windows) GROUP BY 1, 2, 3),
ed AS (
  SELECT dm.station_id, dm.parameter, w.event_name, w.event_year, dm.date,
         dm.date - CAST(w.shift_days AS INTEGER) AS norm_date, w.offset_days, dm.mean, dl.daily_limit,
         CASE WHEN dm.nv > 0 THEN dm.su > CAST(round(dl.daily_limit * 1000000) AS BIGINT) * dm.nv END AS above
  FROM dm JOIN windows w ON w.date = dm.date LEFT JOIN dl ON dl.parameter = dm.parameter
)
