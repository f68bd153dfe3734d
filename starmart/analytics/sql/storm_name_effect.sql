-- uses: storm_summary, yearly_births
WITH totals AS (SELECT birth_year, sum(births) AS births FROM yearly_births GROUP BY birth_year),
sums AS (
    SELECT *,
           (SELECT coalesce(sum(births), 0) FROM yearly_births
            WHERE birth_name = storm_name AND birth_year BETWEEN season - 3 AND season - 1)::BIGINT
               AS births_before,
           (SELECT coalesce(sum(births), 0) FROM yearly_births
            WHERE birth_name = storm_name AND birth_year BETWEEN season + 1 AND season + 3)::BIGINT
               AS births_after,
           (SELECT sum(births) FROM totals WHERE birth_year BETWEEN season - 3 AND season - 1)
               AS all_before,
           (SELECT sum(births) FROM totals WHERE birth_year BETWEEN season + 1 AND season + 3)
               AS all_after
    FROM storm_summary
    WHERE storm_name IS NOT NULL)
SELECT storm_id, storm_name, season, peak_category, births_before, births_after,
       births_before / all_before AS share_before, births_after / all_after AS share_after,
       share_after / nullif(share_before, 0) AS share_ratio
FROM sums
