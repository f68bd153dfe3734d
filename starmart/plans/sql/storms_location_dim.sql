-- uses: storms_by_name_dim
SELECT row_number() OVER (
           ORDER BY storm_id NULLS FIRST, storm_name, storm_type NULLS FIRST, storm_state_code) - 1
           AS location_id,
       storm_id, storm_name, max(storm_year) AS storm_year, storm_type, storm_state_code
FROM storms_by_name_dim
WHERE storm_state_code IS NOT NULL
GROUP BY storm_id, storm_name, storm_type, storm_state_code
