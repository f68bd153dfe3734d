-- uses: storm_track_points
SELECT storm_id, substr(storm_id, 1, 2) AS basin, substr(storm_id, 5, 4)::INT AS season,
       arg_max(storm_name, observed_at) FILTER (storm_name IS NOT NULL) AS storm_name,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS point_count,
       max(wind_kt) AS peak_wind_kt, min(pressure_mbar) AS min_pressure_mbar,
       coalesce(max(category), 0) AS peak_category, count(DISTINCT storm_state_code) AS states_hit
FROM storm_track_points
GROUP BY storm_id
