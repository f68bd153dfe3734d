-- uses: namesake_pairs
SELECT (SELECT count(birth_name) FROM baby_names_fact) AS name_rows,
       (SELECT count(*) FROM storms_metadata_fact) AS storm_rows,
       (SELECT count(*) FROM namesake_pairs) AS pair_estimate
