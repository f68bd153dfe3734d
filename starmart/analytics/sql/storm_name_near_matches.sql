-- uses: one_edit_apart
SELECT storm_name, birth_name, storm_count, births
FROM one_edit_apart
JOIN (SELECT storm_name, count(*) AS storm_count FROM storm_summary GROUP BY storm_name)
  ON storm_name = name_a
JOIN (SELECT birth_name, sum(births)::BIGINT AS births FROM name_counts GROUP BY birth_name)
  ON birth_name = name_b
