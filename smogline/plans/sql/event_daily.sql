WITH {{network_readings}}, {{limits}}, {{event_windows}}, {{event_daily}}
SELECT * FROM ed
