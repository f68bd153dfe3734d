-- uses: usable_updates, wind_bands
SELECT storm_id, category AS alert_level, update_id, issued_at, observed_at, wind_kt
FROM usable_updates JOIN wind_bands ON wind_kt >= low
WHERE change_type = 'upsert' AND storm_type = 'HU'
QUALIFY 1 = row_number() OVER (PARTITION BY storm_id, category ORDER BY issued_at, update_id)
