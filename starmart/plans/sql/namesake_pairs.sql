-- uses: baby_names_fact, storms_metadata_fact
SELECT baby_name_id, storm_meta_id, storm_id, storm_name, storm_year, category, storm_state_code,
       birth_year, birth_name, popularity, birth_state_code, gender
FROM baby_names_fact JOIN storms_metadata_fact ON birth_name = storm_name
