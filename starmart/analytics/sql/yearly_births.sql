-- uses: name_counts
SELECT birth_name, birth_year, sum(births)::BIGINT AS births FROM name_counts GROUP BY ALL
