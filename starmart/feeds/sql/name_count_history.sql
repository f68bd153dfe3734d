-- uses: name_counts, usable_revisions
WITH timeline AS (
    SELECT birth_state_code, gender, birth_year, birth_name, births, issued_at
    FROM (FROM name_counts UNION ALL BY NAME FROM usable_revisions)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY birth_state_code, gender, birth_year, birth_name, issued_at
        ORDER BY revision_id DESC)),
changes AS (
    SELECT * FROM timeline
    QUALIFY births IS DISTINCT FROM lag(births) OVER (
        PARTITION BY birth_state_code, gender, birth_year, birth_name
        ORDER BY issued_at NULLS FIRST))
SELECT birth_state_code, gender, birth_year, birth_name,
       (count(births) OVER in_time)::INT AS version, births,
       issued_at AS valid_from, lead(issued_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (
    PARTITION BY birth_state_code, gender, birth_year, birth_name ORDER BY issued_at NULLS FIRST)
QUALIFY births IS NOT NULL
