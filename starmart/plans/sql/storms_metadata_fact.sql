-- uses: keyed_observations
SELECT row_number() OVER (
           ORDER BY storm_id NULLS FIRST, storm_name, storm_year NULLS FIRST, severity_id,
                    location_id NULLS FIRST, storm_state_code NULLS FIRST) - 1 AS storm_meta_id,
       storm_id, storm_name, storm_year, severity_id, max(category) AS category,
       location_id, storm_state_code
FROM keyed_observations
GROUP BY storm_id, storm_name, storm_year, severity_id, location_id, storm_state_code
