-- uses: name_counts
WITH profiles AS (
    SELECT birth_year // 10 * 10 AS decade, birth_state_code AS code, birth_name, sum(births) AS n
    FROM name_counts GROUP BY ALL),
lengths AS (SELECT decade, code, sqrt(sum(n * n)) AS norm FROM profiles GROUP BY decade, code),
products AS (
    SELECT decade, a.code AS code_a, b.code AS code_b, count(*) AS shared, sum(a.n * b.n) AS dot
    FROM profiles a JOIN profiles b USING (decade, birth_name)
    GROUP BY 1, 2, 3)
SELECT a.decade, a.code AS state_a, b.code AS state_b, coalesce(shared, 0) AS shared_names,
       coalesce(dot, 0) / (a.norm * b.norm) AS similarity
FROM lengths a
JOIN lengths b ON a.decade = b.decade AND a.code < b.code
LEFT JOIN products p ON p.decade = a.decade AND code_a = a.code AND code_b = b.code
