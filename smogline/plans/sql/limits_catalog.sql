WITH {{limits}}
SELECT parameter, limit_name,
       CASE field WHEN 'jahr' THEN 'year' WHEN 'datum' THEN 'day' WHEN 'stunde' THEN 'hour' END AS basis,
       threshold, allowed, legend
FROM limits
