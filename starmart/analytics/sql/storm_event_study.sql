-- uses: storm_summary, yearly_births
WITH totals AS (SELECT birth_year, sum(births) AS births FROM yearly_births GROUP BY birth_year)
SELECT peak_category, total.birth_year - season AS year_offset, count(*) AS storm_count,
       avg((coalesce(own.births, 0) / total.births) / (base.births / base_total.births))
           AS mean_index,
       coalesce(sum(own.births), 0)::BIGINT AS births
FROM storm_summary
JOIN yearly_births base ON base.birth_name = storm_name AND base.birth_year = season - 1
JOIN totals base_total ON base_total.birth_year = season - 1
JOIN totals total ON total.birth_year BETWEEN season - 5 AND season + 5
LEFT JOIN yearly_births own ON own.birth_name = storm_name AND own.birth_year = total.birth_year
GROUP BY 1, 2
