-- uses: name_counts
WITH names AS (
    SELECT birth_state_code, birth_year, birth_name, sum(births) AS n
    FROM name_counts GROUP BY ALL),
ranked AS (
    SELECT *, sum(n) OVER peers AS total,
           sum(n) OVER (peers ORDER BY n DESC, birth_name) AS so_far,
           row_number() OVER (peers ORDER BY n DESC, birth_name) AS place
    FROM names
    WINDOW peers AS (PARTITION BY birth_state_code, birth_year))
SELECT birth_state_code, birth_year, count(*) AS name_count, sum(n)::BIGINT AS births,
       exp(sum(-n / total * ln(n / total))) AS effective_names,
       min(place) FILTER (2 * so_far >= total) AS names_for_half, max(n / total) AS top_share
FROM ranked
GROUP BY birth_state_code, birth_year
