SELECT (SELECT count(*) FROM stations) AS n_stations,
       CAST(year((min(zeit) AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS INTEGER) AS first_year,
       CAST(year((max(zeit) AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS INTEGER) AS last_year,
       min(zeit) AS first_ts, max(zeit) AS last_ts
FROM observations
