-- uses: usable_updates, wind_bands
SELECT *,
       (SELECT max(category) FROM wind_bands WHERE storm_type = 'HU' AND wind_kt >= low) AS category
FROM usable_updates
