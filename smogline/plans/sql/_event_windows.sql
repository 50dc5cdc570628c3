-- Dates around each occasion in every local year of the observations.
span AS (
  SELECT CAST(year((min(zeit) AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS INTEGER) AS y0,
         CAST(year((max(zeit) AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS INTEGER) AS y1
  FROM observations
),
anchored AS (
  SELECT o.event_name, CAST(y.event_year AS INTEGER) AS event_year,
         make_date(CAST(y.event_year AS INTEGER), o.month, 1) + (o.day - 1) AS anchor,
         make_date(2000, o.month, 1) + (o.day - 1) AS anchor_axis,
         o.month, CASE WHEN o.window_days <= 1 THEN 1 ELSE (o.window_days - 1) // 2 END AS h
  FROM occasions o, span, LATERAL (SELECT unnest(range(span.y0, span.y1 + 1)) AS event_year) y
),
windows AS (
  SELECT event_name, event_year, anchor + CAST(k AS INTEGER) AS date, CAST(k AS INTEGER) AS offset_days,
         anchor, anchor - anchor_axis AS shift_days
  FROM (SELECT *, unnest(range(-h, h + 1)) AS k FROM anchored WHERE month(anchor) = month)
)
