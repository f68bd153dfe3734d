-- uses: name_counts, name_counts_upsert
SELECT birth_year,
       count(*) FILTER (b.births IS NULL) AS keys_added,
       count(*) FILTER (b.births <> a.births) AS keys_changed,
       count(*) FILTER (a.births IS NULL) AS keys_removed,
       coalesce(sum(b.births), 0)::BIGINT AS births_before,
       coalesce(sum(a.births), 0)::BIGINT AS births_after
FROM name_counts b
FULL JOIN name_counts_upsert a USING (birth_state_code, gender, birth_year, birth_name)
GROUP BY birth_year
HAVING bool_or(b.births IS DISTINCT FROM a.births)
