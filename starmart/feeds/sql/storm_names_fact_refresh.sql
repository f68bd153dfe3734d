-- uses: namesake_pairs
SELECT baby_name_id, storm_meta_id, birth_name,
       if(birth_year >= 2000 OR storm_year >= 2000, 2, 1) AS load_no
FROM namesake_pairs
