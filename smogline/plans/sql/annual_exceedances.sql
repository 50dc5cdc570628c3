WITH {{network_readings}}, {{limits}}, {{exceedances}}
SELECT station_id, parameter, limit_name, year, mean, n, margin, breached FROM annual
