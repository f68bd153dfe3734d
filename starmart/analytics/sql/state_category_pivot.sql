-- uses: hit_states
SELECT code AS state_code, state AS state_name,
       count(storm_id) FILTER (strength IS NULL) AS below_hurricane,
       count(*) FILTER (strength = 1) AS category_1,
       count(*) FILTER (strength = 2) AS category_2,
       count(*) FILTER (strength = 3) AS category_3,
       count(*) FILTER (strength = 4) AS category_4,
       count(*) FILTER (strength = 5) AS category_5,
       max(hurricane_at) AS last_hurricane_at
FROM state_list LEFT JOIN hit_states ON code = storm_state_code
GROUP BY code, state
