-- uses: storm_track_points, deciding_updates
SELECT p.*, NULL::BIGINT AS update_id
FROM storm_track_points p ANTI JOIN deciding_updates USING (storm_id, observed_at)
UNION ALL
SELECT storm_id, observed_at, u.storm_name, u.storm_type, u.latitude, u.longitude, u.wind_kt,
       u.pressure_mbar, p.storm_state_code, u.category, u.update_id
FROM deciding_updates u LEFT JOIN storm_track_points p USING (storm_id, observed_at)
WHERE change_type = 'upsert'
