-- uses: valid_name_lines
SELECT birth_state_code, gender, birth_year, birth_name,
       sum(popularity)::BIGINT AS births, count(*) AS line_count
FROM valid_name_lines
GROUP BY ALL
