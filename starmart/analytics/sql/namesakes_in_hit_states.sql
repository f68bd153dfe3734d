-- uses: valid_namesake_pairs
WITH once AS (
    SELECT storm_id, storm_name, storm_year, storm_state_code AS state_code, state_name,
           baby_name_id, birth_year, popularity, max(category) AS category
    FROM valid_namesake_pairs
    WHERE birth_state_code = storm_state_code AND storm_year IN (birth_year, birth_year::BIGINT - 1)
    GROUP BY ALL)
SELECT storm_id, storm_name, storm_year, state_code, state_name, max(category) AS max_category,
       sum(if(birth_year = storm_year, popularity, 0))::BIGINT AS births_same_year,
       sum(if(birth_year > storm_year, popularity, 0))::BIGINT AS births_next_year
FROM once
GROUP BY storm_id, storm_name, storm_year, state_code, state_name
