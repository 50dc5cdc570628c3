-- Export lines located by header name, classified, and parsed.
l AS (
  SELECT file_name, line_no, any_value(station_id) AS station_id,
         regexp_replace(regexp_replace(any_value(line), '^\x{FEFF}', ''), '\r$', '') AS text
  FROM export_lines GROUP BY 1, 2
),
f AS (SELECT *, list_transform(string_split(text, ';'), lambda x: trim(x)) AS fields FROM l),
h AS (SELECT file_name, fields AS header FROM f WHERE line_no = 1),
d AS (
  SELECT f.*, h.header,
         CASE WHEN list_position(h.header, 'Datum/Zeit') > 0 THEN f.fields[list_position(h.header, 'Datum/Zeit')] END AS t,
         CASE WHEN list_position(h.header, 'PM10 (Stundenmittelwerte)') > 0 THEN f.fields[list_position(h.header, 'PM10 (Stundenmittelwerte)')] END AS v1,
         CASE WHEN list_position(h.header, 'PM2.5 (Stundenmittelwerte)') > 0 THEN f.fields[list_position(h.header, 'PM2.5 (Stundenmittelwerte)')] END AS v2,
         CASE WHEN list_position(h.header, 'O3 (Stundenmittelwerte)') > 0 THEN f.fields[list_position(h.header, 'O3 (Stundenmittelwerte)')] END AS v3
  FROM f LEFT JOIN h USING (file_name) WHERE f.line_no > 1
),
c AS (
  SELECT *,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(t AS TIMESTAMPTZ) END AS zeit,
         (coalesce(v1, '') <> '' AND NOT regexp_full_match(v1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR (coalesce(v2, '') <> '' AND NOT regexp_full_match(v2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
      OR (coalesce(v3, '') <> '' AND NOT regexp_full_match(v3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS bad_value
  FROM d
),
k AS (
  SELECT *,
         CASE WHEN trim(text) = '' THEN 'blank'
              WHEN fields = header THEN 'header'
              WHEN header IS NULL OR len(fields) <> len(header) OR zeit IS NULL OR bad_value THEN 'reject'
              ELSE 'data' END AS kind,
         CASE WHEN header IS NULL OR len(fields) <> len(header) THEN 'field_count'
              WHEN zeit IS NULL THEN 'bad_time' WHEN bad_value THEN 'bad_value' END AS reason
  FROM c
),
exported AS (
  SELECT station_id AS station, zeit, CAST(v1 AS DOUBLE) AS pm10,
         CAST(nullif(v2, '') AS DOUBLE) AS pm2_5, CAST(nullif(v3, '') AS DOUBLE) AS o3
  FROM k WHERE kind = 'data' AND v1 <> ''
)
