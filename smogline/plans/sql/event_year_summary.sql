WITH {{network_readings}}, {{limits}}, {{event_windows}}, {{event_daily}}
SELECT station_id, parameter, event_name, event_year, count(mean) AS n_days, avg(mean) AS mean_of_days,
       max(mean) AS max_day,
       CASE WHEN bool_or(daily_limit IS NOT NULL) THEN count(*) FILTER (WHERE above) END AS days_above
FROM ed GROUP BY 1, 2, 3, 4
