WITH {{network_readings}}, {{event_windows}}
SELECT r.station_id, r.parameter, w.event_name, w.event_year, r.zeit,
       r.lt - to_days(CAST(w.shift_days AS INTEGER)) AS norm_time,
       CAST(floor(epoch(r.lt - CAST(w.anchor AS TIMESTAMP)) / 3600) AS INTEGER) AS offset_hours,
       r.value
FROM r JOIN windows w ON w.date = r.d
