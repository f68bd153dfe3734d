-- uses: checked_name_lines
SELECT source_file, raw_line, reason, count(*) AS copies
FROM checked_name_lines
WHERE reason IS NOT NULL
GROUP BY ALL
