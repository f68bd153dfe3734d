-- uses: keyed_observations
SELECT storm_id, storm_name, storm_date, storm_time, storm_type, storm_state_code,
       severity_id, location_id
FROM keyed_observations
