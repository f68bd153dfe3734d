-- uses: storm_summary, name_counts
-- Works on code points; DuckDB's own edit distance counts bytes.
WITH names(given_name) AS (
    SELECT storm_name FROM storm_summary UNION SELECT birth_name FROM name_counts),
shortened AS (
    SELECT given_name, i, substr(given_name, 1, i - 1) || substr(given_name, i + 1) AS rest
    FROM (SELECT given_name, unnest(generate_series(1, length(given_name))) AS i FROM names))
SELECT a.given_name AS name_a, b.given_name AS name_b
FROM shortened a JOIN shortened b USING (i, rest)
WHERE a.given_name <> b.given_name
UNION
SELECT given_name, rest FROM shortened WHERE rest IN (FROM names)
UNION
SELECT rest, given_name FROM shortened WHERE rest IN (FROM names)
