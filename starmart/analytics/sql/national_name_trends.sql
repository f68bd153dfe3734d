-- uses: name_counts
WITH totals AS (
    SELECT birth_year, gender, birth_name, sum(births)::BIGINT AS births, count(*) AS state_count
    FROM name_counts GROUP BY ALL),
ranked AS (
    SELECT *, births / sum(births) OVER (PARTITION BY birth_year, gender) AS share,
           (rank() OVER (PARTITION BY birth_year, gender ORDER BY births DESC))::INT AS name_rank
    FROM totals)
SELECT r.*, coalesce(p.births, 0) AS previous_births, p.name_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p
       ON p.birth_name = r.birth_name AND p.gender = r.gender AND p.birth_year = r.birth_year - 1
