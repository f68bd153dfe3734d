-- uses: parsed_name_lines
SELECT birth_name, count(*) AS line_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM parsed_name_lines
WHERE birth_name IS NOT NULL
GROUP BY birth_name
QUALIFY 1000 * line_estimate >= total_lines
