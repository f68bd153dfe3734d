SELECT source_file, raw_line, len(fields) AS field_count,
       trim(fields[1], ' ') AS birth_state_code,
       trim(fields[2], ' ') AS gender,
       trim(fields[3], ' ') AS birth_year,
       lower(trim(fields[4], ' ')) AS birth_name,
       trim(fields[5], ' ') AS popularity
FROM (SELECT *, string_split(raw_line, ',') AS fields FROM name_lines)
