-- uses: storm_summary, hit_states, name_counts
WITH debuts AS (
    SELECT birth_state_code, birth_name, birth_year, sum(births)::BIGINT AS debut_births,
           birth_year = min(birth_year) OVER (PARTITION BY birth_name) AS first_anywhere
    FROM name_counts
    GROUP BY birth_state_code, birth_name, birth_year
    QUALIFY birth_year = min(birth_year) OVER (PARTITION BY birth_state_code, birth_name)
        AND birth_year > min(birth_year) OVER (PARTITION BY birth_state_code))
SELECT s.storm_id, birth_state_code, storm_name, season, birth_year AS debut_year, debut_births,
       h.storm_id IS NOT NULL AS state_was_hit, first_anywhere
FROM storm_summary s
JOIN debuts ON birth_name = storm_name AND birth_year BETWEEN season AND season + 2
LEFT JOIN hit_states h ON h.storm_id = s.storm_id AND storm_state_code = birth_state_code
