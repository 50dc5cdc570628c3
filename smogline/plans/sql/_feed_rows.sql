-- Feed records of parsable pages, and the usable rows they give.
pages AS (
  SELECT page_id, station_id, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY'
              THEN from_json(body, '{"records": [{"recordid": "VARCHAR", "fields": {"datum_zeit": "VARCHAR",
                     "pm10_stundenmittelwerte_ug_m3": "DOUBLE", "pm2_5_stundenmittelwerte_ug_m3": "DOUBLE",
                     "o3_stundenmittelwerte_ug_m3": "DOUBLE", "no2_stundenmittelwerte_ug_m3": "DOUBLE"}}]}').records
         END AS recs
  FROM feed_pages
),
recs AS (
  SELECT page_id, station_id, fetched_at, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS record_index,
         unnest(recs) AS r
  FROM pages WHERE recs IS NOT NULL
),
records AS (
  SELECT page_id, record_index, station_id, fetched_at, r.recordid AS recordid, r.fields.datum_zeit AS datum_zeit,
         CASE WHEN regexp_full_match(r.fields.datum_zeit, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(r.fields.datum_zeit AS TIMESTAMPTZ) END AS ts,
         r.fields.pm10_stundenmittelwerte_ug_m3 AS pm10, r.fields.pm2_5_stundenmittelwerte_ug_m3 AS pm2_5,
         r.fields.o3_stundenmittelwerte_ug_m3 AS o3, r.fields.no2_stundenmittelwerte_ug_m3 AS no2
  FROM recs
),
fr AS (
  SELECT DISTINCT page_id, fetched_at, station_id AS station, ts AS zeit, pm10, pm2_5, o3, no2 AS nox
  FROM records WHERE pm2_5 > 0 AND ts IS NOT NULL
),
feed AS (SELECT DISTINCT station, zeit, pm10, pm2_5, o3, nox FROM fr),
hwm AS (SELECT station, max(zeit) AS hwm FROM measurements GROUP BY 1),
synced AS (
  SELECT f.* FROM feed f LEFT JOIN hwm h USING (station) WHERE h.hwm IS NULL OR f.zeit > h.hwm
),
page_max AS (SELECT station, page_id, fetched_at, max(zeit) AS pmax FROM fr GROUP BY 1, 2, 3),
page_bound AS (
  SELECT station, page_id,
         max(pmax) OVER (PARTITION BY station ORDER BY fetched_at, page_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM page_max
),
streamed AS (
  SELECT fr.station, fr.zeit, fr.pm10, fr.pm2_5, fr.o3, fr.nox, fr.page_id
  FROM fr JOIN page_bound b USING (station, page_id) LEFT JOIN hwm h USING (station)
  WHERE (b.before IS NULL OR fr.zeit > b.before) AND (h.hwm IS NULL OR fr.zeit > h.hwm)
)
