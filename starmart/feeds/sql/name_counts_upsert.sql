-- uses: name_counts, usable_revisions
SELECT birth_state_code, gender, birth_year, birth_name, births, revision_id
FROM (FROM name_counts UNION ALL BY NAME FROM usable_revisions)
QUALIFY births IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY birth_state_code, gender, birth_year, birth_name
    ORDER BY issued_at DESC NULLS LAST, revision_id DESC)
