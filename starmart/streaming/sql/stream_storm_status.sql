-- uses: deciding_updates
SELECT storm_id, count(*) OVER storm AS point_count, max(wind_kt) OVER storm AS peak_wind_kt,
       observed_at, storm_name, storm_type, latitude, longitude, wind_kt
FROM deciding_updates
WHERE change_type = 'upsert'
WINDOW storm AS (PARTITION BY storm_id)
QUALIFY observed_at = max(observed_at) OVER storm
