-- uses: valid_name_lines, storms_by_name_dim
SELECT storm_id, storm_name, count(*) AS line_count, sum(popularity)::BIGINT AS births
FROM (SELECT DISTINCT storm_id, storm_name FROM storms_by_name_dim WHERE storm_id IS NOT NULL)
JOIN valid_name_lines ON birth_name = storm_name
GROUP BY ALL
