-- uses: checked_name_lines
SELECT source_file, count(*) AS line_count,
       count(*) - count(DISTINCT raw_line) AS repeated_lines,
       count(*) FILTER (reason IS NULL) AS valid_lines,
       count(*) FILTER (reason IS NULL AND birth_state_code <> substr(source_file, 1, 2))
           AS misfiled_lines,
       coalesce(sum(popularity) FILTER (reason IS NULL), 0)::BIGINT AS births,
       min(birth_year) FILTER (reason IS NULL) AS first_year,
       max(birth_year) FILTER (reason IS NULL) AS last_year
FROM checked_name_lines
GROUP BY source_file
