WITH {{network_readings}}, {{limits}}, {{exceedances}},
c AS (SELECT parameter, limit_name, station_id, year, n_above FROM daily
      UNION ALL SELECT parameter, limit_name, station_id, year, n_above FROM hourly),
k AS (SELECT *, row_number() OVER (PARTITION BY parameter, limit_name
                                   ORDER BY n_above DESC, station_id, year) AS rank FROM c)
SELECT parameter, limit_name, CAST(rank AS INTEGER) AS rank, station_id, year, n_above FROM k WHERE rank <= 10
