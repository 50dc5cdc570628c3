-- Every limit nested in the parameter catalogue.
limits AS (
  SELECT lower(trim(parameter)) AS parameter, g.name AS limit_name, g.time_agg_field AS field,
         g.value AS threshold, g.max_exceedances AS allowed, g.legend AS legend
  FROM (SELECT parameter, unnest(guidelines) AS g FROM pollutants)
)
