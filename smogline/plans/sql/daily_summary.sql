WITH {{network_readings}}, {{limits}}, {{exceedances}},
w AS (SELECT station_id, parameter, limit_name, max(n_above) AS worst_n FROM daily GROUP BY 1, 2, 3)
SELECT d.station_id, d.parameter, d.limit_name, min(d.year) AS first_year, max(d.year) AS last_year,
       CAST(max(d.year) - min(d.year) + 1 AS INTEGER) AS year_span,
       count(*) FILTER (WHERE d.breached) AS years_breached,
       min(d.year) FILTER (WHERE d.n_above = w.worst_n) AS worst_year, any_value(w.worst_n) AS worst_n
FROM daily d JOIN w USING (station_id, parameter, limit_name)
GROUP BY 1, 2, 3
