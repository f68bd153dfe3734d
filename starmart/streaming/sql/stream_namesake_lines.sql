-- uses: valid_name_lines, storm_summary
SELECT storm_id, season, peak_category, birth_name, birth_year, birth_state_code, gender, popularity
FROM valid_name_lines
JOIN storm_summary ON storm_name = birth_name AND birth_year IN (season, season + 1)
