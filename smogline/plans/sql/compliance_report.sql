WITH {{network_readings}}, {{limits}}, {{exceedances}}
SELECT * FROM report
