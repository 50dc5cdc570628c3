WITH {{event_windows}}
SELECT event_name, event_year, date, offset_days FROM windows
