-- uses: valid_namesake_pairs
WITH pairs AS (
    SELECT birth_year // 10 * 10 AS decade, gender, coalesce(category, 0) AS category,
           baby_name_id, popularity
    FROM valid_namesake_pairs
    WHERE birth_year = storm_year),
once AS (
    SELECT decade, gender, category, baby_name_id, popularity
    FROM pairs
    GROUP BY baby_name_id, popularity, CUBE (decade, gender, category))
SELECT decade, gender, category, count(*) AS line_count, sum(popularity)::BIGINT AS births
FROM once
GROUP BY decade, gender, category
