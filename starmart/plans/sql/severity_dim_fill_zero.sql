-- uses: storms_severity_dim
SELECT severity_id, storm_id, storm_name, coalesce(storm_year, 0) AS storm_year,
       coalesce(category, 0) AS category,
       coalesce(max_sustained_wind_kt, 0) AS max_sustained_wind_kt
FROM storms_severity_dim
