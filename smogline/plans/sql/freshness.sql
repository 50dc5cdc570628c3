WITH l AS (SELECT station, max(zeit) AS latest_ts FROM measurements GROUP BY 1),
a AS (SELECT TIMESTAMPTZ '2025-07-01 00:30:00+00' AS as_of)
SELECT station, latest_ts, CAST(floor(epoch(as_of - latest_ts) / 3600) AS BIGINT) AS hours_behind,
       as_of - latest_ts < INTERVAL 1 HOUR AS fresh,
       date_trunc('hour', latest_ts) AS backfill_from, date_trunc('hour', as_of) AS backfill_to
FROM l, a
