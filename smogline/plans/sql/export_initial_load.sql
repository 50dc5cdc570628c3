WITH {{export_lines}}
SELECT * FROM exported
