WITH {{export_lines}}
SELECT file_name, line_no, station_id, reason FROM k WHERE kind = 'reject'
