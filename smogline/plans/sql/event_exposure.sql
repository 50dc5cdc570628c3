WITH {{network_readings}}, {{event_windows}}, {{limits}},
bound AS (SELECT parameter, min(threshold) AS daily_limit FROM limits WHERE field = 'datum' GROUP BY 1),
h AS (
  SELECT r.station_id, r.parameter, w.event_name, w.event_year, b.daily_limit,
         CAST(floor(epoch(r.lt - CAST(w.anchor AS TIMESTAMP)) / 3600) AS INTEGER) AS since, avg(r.value) AS value
  FROM r JOIN windows w ON w.date = r.d JOIN bound b ON b.parameter = r.parameter
  WHERE r.value IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
),
run AS (
  SELECT station_id, parameter, event_name, event_year, count(*) AS hours FROM (
    SELECT *, since - row_number() OVER (PARTITION BY station_id, parameter, event_name, event_year ORDER BY since) AS island
    FROM h WHERE value > daily_limit)
  GROUP BY 1, 2, 3, 4, island
),
longest AS (SELECT station_id, parameter, event_name, event_year, max(hours) AS hours FROM run GROUP BY 1, 2, 3, 4)
SELECT h.station_id, h.parameter, h.event_name, h.event_year, max(value) AS peak, first(since ORDER BY value DESC, since) AS peak_offset_hours,
       count(*) FILTER (WHERE value > daily_limit) AS hours_above, coalesce(any_value(l.hours), 0) AS longest_run,
       coalesce(sum(value - daily_limit) FILTER (WHERE value > daily_limit), 0) AS area_above
FROM h LEFT JOIN longest l USING (station_id, parameter, event_name, event_year) GROUP BY 1, 2, 3, 4
