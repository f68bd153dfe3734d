-- uses: storm_summary
SELECT storm_id, storm_name, season, (row_number() OVER uses)::INT AS use_no,
       lag(storm_id) OVER uses AS previous_storm_id, season - lag(season) OVER uses AS years_since,
       max(peak_category) OVER (uses ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS strongest_earlier_category,
       lead(storm_id) OVER uses IS NULL AS is_last_use
FROM storm_summary
WHERE storm_name IS NOT NULL
WINDOW uses AS (PARTITION BY storm_name ORDER BY season, first_seen, storm_id)
