WITH {{feed_rows}},
s AS (SELECT station AS station_id, zeit FROM measurements
      UNION ALL SELECT station, zeit FROM streamed
      UNION ALL SELECT station_id, NULL FROM feed_pages),
l AS (SELECT station_id, max(zeit) AS latest_ts FROM s GROUP BY 1),
a AS (SELECT TIMESTAMPTZ '2025-07-01 00:30:00+00' AS as_of)
SELECT station_id, latest_ts, CAST(floor(epoch(as_of - latest_ts) / 3600) AS BIGINT) AS hours_behind,
       as_of - latest_ts < INTERVAL 1 HOUR AS fresh
FROM l, a
