-- uses: storm_track_points
SELECT storm_id, storm_state_code, max(category) AS strength,
       max(observed_at) FILTER (category IS NOT NULL) AS hurricane_at
FROM storm_track_points
WHERE storm_state_code IS NOT NULL
GROUP BY ALL
