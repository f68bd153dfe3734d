-- uses: parsed_name_lines
SELECT *,
       CASE WHEN trim(raw_line, ' ') = '' THEN 'blank_line'
            WHEN field_count < 5 THEN 'short_line'
            WHEN (birth_state_code IN (SELECT code FROM state_list)) IS NOT TRUE
                THEN 'unknown_state'
            WHEN (gender IN ('F', 'M')) IS NOT TRUE THEN 'bad_gender'
            WHEN (birth_year BETWEEN 1000 AND 9999) IS NOT TRUE THEN 'bad_year'
            WHEN birth_name IS NULL THEN 'missing_name'
            WHEN (popularity BETWEEN 1 AND 2147483647) IS NOT TRUE THEN 'bad_count'
       END AS reason
FROM parsed_name_lines
