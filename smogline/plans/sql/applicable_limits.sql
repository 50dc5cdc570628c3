WITH {{limits}},
fits AS (
  SELECT * FROM (VALUES ('jahr', 'jahr'), ('jahr', 'mitte_jahr'), ('monat', 'monat'), ('monat', 'mitte_monat'),
                        ('datum', 'monat'), ('datum', 'datum'), ('datum', 'tag'), ('stunde', 'stunde'),
                        ('stunde', 'zeit')) f(field, grain)
)
SELECT l.parameter, l.limit_name, f.grain, l.threshold, l.legend FROM limits l JOIN fits f ON f.field = l.field
