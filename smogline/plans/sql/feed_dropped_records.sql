WITH {{feed_rows}},
pg AS (SELECT station_id, count(*) FILTER (WHERE recs IS NULL) AS unparsable_pages FROM pages GROUP BY 1),
rc AS (SELECT station_id, count(*) AS n_records,
              count(*) FILTER (WHERE NOT coalesce(pm2_5 > 0 AND ts IS NOT NULL, FALSE)) AS n_gated
       FROM records GROUP BY 1),
ds AS (SELECT station AS station_id, count(*) AS n_distinct FROM feed GROUP BY 1),
ap AS (SELECT station AS station_id, count(*) AS n_appended FROM streamed GROUP BY 1)
SELECT pg.station_id, pg.unparsable_pages, coalesce(n_records, 0) AS n_records, coalesce(n_gated, 0) AS n_gated,
       coalesce(n_records, 0) - coalesce(n_gated, 0) - coalesce(n_distinct, 0) AS n_repeated,
       coalesce(n_distinct, 0) - coalesce(n_appended, 0) AS n_stale, coalesce(n_appended, 0) AS n_appended
FROM pg LEFT JOIN rc USING (station_id) LEFT JOIN ds USING (station_id) LEFT JOIN ap USING (station_id)
