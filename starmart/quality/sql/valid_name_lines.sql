-- uses: checked_name_lines
SELECT * FROM checked_name_lines WHERE reason IS NULL
