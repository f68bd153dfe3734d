-- uses: classified_observations
SELECT storm_id, storm_name, storm_date, storm_time, storm_type, max_sustained_wind_kt,
       category, sustained_wind_kt
FROM classified_observations
