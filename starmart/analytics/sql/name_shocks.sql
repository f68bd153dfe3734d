-- uses: storm_summary, yearly_births
WITH steps AS (
    SELECT p.birth_name, p.birth_year + 1 AS birth_year, p.births AS previous_births,
           coalesce(n.births, 0) AS births
    FROM yearly_births p
    LEFT JOIN yearly_births n ON n.birth_name = p.birth_name AND n.birth_year = p.birth_year + 1)
SELECT *, if(births < previous_births, 'fall', 'rise') AS direction,
       (SELECT max(peak_category) FROM storm_summary
        WHERE storm_name = birth_name AND season IN (birth_year, birth_year - 1)) AS storm_category
FROM steps
WHERE birth_year IN (SELECT birth_year FROM yearly_births) AND previous_births >= 50
  AND (2 * births <= previous_births OR births >= 2 * previous_births)
