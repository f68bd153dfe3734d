-- uses: storm_summary, yearly_births
WITH candidates AS (FROM yearly_births ANTI JOIN storm_summary ON birth_name = storm_name),
nearest AS (
    SELECT storm_id, storm_name, season, own.births AS births_before,
           c.birth_name AS control_name, c.births AS control_before
    FROM storm_summary
    JOIN yearly_births own ON own.birth_name = storm_name AND own.birth_year = season - 1
    LEFT JOIN candidates c ON c.birth_year = own.birth_year
    QUALIFY 1 = row_number() OVER (
        PARTITION BY storm_id ORDER BY abs(c.births - own.births), c.birth_name))
SELECT storm_id, storm_name, births_before, coalesce(own.births, 0) AS births_after,
       control_name, control_before,
       if(control_name IS NULL, NULL, coalesce(c.births, 0)) AS control_after
FROM nearest
LEFT JOIN yearly_births own ON own.birth_name = storm_name AND own.birth_year = season + 1
LEFT JOIN yearly_births c ON c.birth_name = control_name AND c.birth_year = season + 1
