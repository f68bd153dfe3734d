-- uses: classified_observations
SELECT row_number() OVER (
           ORDER BY storm_id NULLS FIRST, storm_name, storm_year NULLS FIRST,
                    category NULLS FIRST) - 1 AS severity_id,
       storm_id, storm_name, storm_year, category,
       max(max_sustained_wind_kt) AS max_sustained_wind_kt
FROM classified_observations
GROUP BY storm_id, storm_name, storm_year, category
