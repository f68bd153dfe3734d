-- uses: split_name_lines
SELECT source_file, raw_line, field_count,
       nullif(birth_state_code, '') AS birth_state_code,
       nullif(gender, '') AS gender,
       try_cast(regexp_extract(birth_year, '^[+-]?[0-9]+$') AS INT) AS birth_year,
       nullif(birth_name, '') AS birth_name,
       try_cast(regexp_extract(popularity, '^[+-]?[0-9]+$') AS BIGINT) AS popularity
FROM split_name_lines
