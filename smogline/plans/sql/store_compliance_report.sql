WITH {{store_readings}}, {{limits}}, {{exceedances}}
SELECT * FROM report
