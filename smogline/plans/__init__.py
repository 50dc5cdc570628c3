"""Jobs: each query as a function of (spark, tables folder) returning a DataFrame."""
