SELECT code AS state_code, state AS state_name,
       row_number() OVER (ORDER BY state, code) - 1 AS state_id
FROM state_list
