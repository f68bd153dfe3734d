-- uses: storms_by_name_dim, name_counts
WITH storms AS (
    SELECT storm_name, count(DISTINCT storm_id) AS storm_count
    FROM storms_by_name_dim GROUP BY storm_name),
babies AS (SELECT birth_name, sum(births)::BIGINT AS births FROM name_counts GROUP BY birth_name)
SELECT coalesce(storm_name, birth_name) AS given_name,
       CASE WHEN birth_name IS NULL THEN 'storms_only'
            WHEN storm_name IS NULL THEN 'babies_only'
            ELSE 'both' END AS found_in,
       coalesce(storm_count, 0) AS storm_count, coalesce(births, 0) AS births
FROM storms FULL JOIN babies ON storm_name = birth_name
