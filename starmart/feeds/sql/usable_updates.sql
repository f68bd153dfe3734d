SELECT DISTINCT update_id, issued_at, change_type, trim(storm_id, ' ') AS storm_id, observed_at,
       nullif(nullif(lower(trim(storm_name, ' ')), ''), 'unnamed') AS storm_name,
       nullif(trim(storm_type, ' '), '') AS storm_type, latitude, longitude,
       if(wind_kt >= 0, wind_kt, NULL) AS wind_kt,
       if(pressure_mbar >= 1, pressure_mbar, NULL) AS pressure_mbar
FROM track_updates
WHERE regexp_full_match(trim(storm_id, ' '), '[A-Z]{2}[0-9]{6}') AND observed_at IS NOT NULL
  AND (change_type = 'delete'
       OR change_type = 'upsert' AND isfinite(latitude) AND isfinite(longitude)
          AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
