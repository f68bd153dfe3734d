SELECT *
FROM (SELECT revision_id, issued_at, change_type,
             nullif(trim(birth_state_code, ' '), '') AS birth_state_code,
             trim(gender, ' ') AS gender, birth_year, lower(trim(birth_name, ' ')) AS birth_name,
             if(change_type = 'upsert', popularity, NULL) AS births
      FROM name_revisions)
WHERE birth_state_code IN (SELECT code FROM state_list) AND gender IN ('F', 'M')
  AND birth_year BETWEEN 1000 AND 9999 AND birth_name <> ''
  AND (change_type = 'delete' OR births BETWEEN 1 AND 2147483647)
