-- uses: storm_name_effect, storm_summary, yearly_births
WITH placebos AS (
    SELECT season, birth_name,
           coalesce(sum(births) FILTER (birth_year < season), 0) AS before,
           coalesce(sum(births) FILTER (birth_year > season), 0) AS after
    FROM yearly_births JOIN (SELECT DISTINCT season FROM storm_summary)
        ON birth_year BETWEEN season - 3 AND season + 3
    WHERE birth_name NOT IN (SELECT storm_name FROM storm_summary WHERE storm_name IS NOT NULL)
    GROUP BY ALL
)
SELECT storm_id, storm_name, e.season, births_before, births_after,
       count(before) AS placebo_count,
       count(*) FILTER (after * births_before < births_after * before) AS lower_count,
       count(*) FILTER (after * births_before > births_after * before) AS higher_count,
       least(1, 2 * (1 + placebo_count - greatest(lower_count, higher_count)) / (1 + placebo_count))
           AS p_value
FROM storm_name_effect e LEFT JOIN placebos p
    ON p.season = e.season AND 2 * before >= births_before AND before <= 2 * births_before
WHERE births_before > 0
GROUP BY storm_id, storm_name, e.season, births_before, births_after
