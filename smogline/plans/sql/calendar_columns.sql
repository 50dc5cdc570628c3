WITH z AS (SELECT DISTINCT zeit FROM observations),
c AS (SELECT zeit, (zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS lt,
             CAST((zeit AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) AS d FROM z)
SELECT zeit, d AS date, CAST(week(d) AS INTEGER) AS iso_week, CAST(isoyear(d) AS INTEGER) AS iso_year,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(hour(lt) AS INTEGER) AS hour, d + CAST(3 - isodow(d) AS INTEGER) AS week_anchor,
       CAST(date_trunc('month', d) AS DATE) + 14 AS month_anchor,
       CAST(date_trunc('year', d) AS DATE) + 181 AS year_anchor,
       ['Jan', 'Feb', 'Mrz', 'Apr', 'Mai', 'Jun', 'Jul', 'Aug', 'Sep', 'Okt', 'Nov', 'Dez'][month(d)] AS month_label
FROM c
