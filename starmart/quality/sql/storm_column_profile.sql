WITH cells AS (
    SELECT column_name, cell, nullif(trim(cell, ' '), '') AS content, true AS is_cell
    FROM storm_tracks UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       count(is_cell) - count(cell) AS null_count,
       count(cell) - count(content) AS blank_count,
       count(*) FILTER (content <> cell) AS padded_count,
       count(DISTINCT content) AS distinct_count,
       min(content) AS min_value, max(content) AS max_value,
       max(length(content))::INT AS max_length
FROM (DESCRIBE storm_tracks) LEFT JOIN cells USING (column_name)
GROUP BY column_name
