-- uses: parsed_name_lines
SELECT row_number() OVER (
           ORDER BY birth_year NULLS FIRST, birth_name NULLS FIRST, popularity NULLS FIRST,
                    birth_state_code NULLS FIRST, gender NULLS FIRST) - 1 AS baby_name_id,
       birth_year, popularity, birth_state_code, gender, birth_name
FROM parsed_name_lines
