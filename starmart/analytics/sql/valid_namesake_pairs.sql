-- uses: namesake_pairs
SELECT p.*, state AS state_name
FROM namesake_pairs p JOIN state_list ON code = birth_state_code
WHERE gender IN ('F', 'M') AND birth_year BETWEEN 1000 AND 9999
  AND popularity BETWEEN 1 AND 2147483647
