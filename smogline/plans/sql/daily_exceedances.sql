WITH {{network_readings}}, {{limits}}, {{exceedances}}
SELECT station_id, parameter, limit_name, year, n_above, n_not_above, n_missing, pct_above, breached FROM daily
