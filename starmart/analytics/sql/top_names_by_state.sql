-- uses: name_counts
SELECT birth_state_code, birth_year, gender,
       (row_number() OVER (peers ORDER BY births DESC, birth_name))::INT AS place,
       state AS state_name, birth_name, births, births / sum(births) OVER peers AS share
FROM name_counts JOIN state_list ON code = birth_state_code
WINDOW peers AS (PARTITION BY birth_state_code, birth_year, gender)
QUALIFY place <= 5
