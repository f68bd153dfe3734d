-- uses: storm_track_points
WITH runs AS (
    SELECT *,
           row_number() OVER track - row_number() OVER (
               PARTITION BY storm_id, storm_state_code ORDER BY observed_at) AS run,
           lag(storm_state_code IS NULL, 1, false) OVER track AS after_sea
    FROM storm_track_points
    WINDOW track AS (PARTITION BY storm_id ORDER BY observed_at))
SELECT storm_id,
       (row_number() OVER (PARTITION BY storm_id ORDER BY min(observed_at)))::INT AS passage_no,
       storm_state_code, min(observed_at) AS entered_at, max(observed_at) AS last_at,
       count(*) AS point_count, first(wind_kt ORDER BY observed_at) AS entry_wind_kt,
       coalesce(max(category), 0) AS max_category, first(after_sea ORDER BY observed_at) AS from_sea
FROM runs
WHERE storm_state_code IS NOT NULL
GROUP BY storm_id, storm_state_code, run
