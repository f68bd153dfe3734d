-- uses: storm_track_points
-- The damage to expect in categories 1 to 5.
WITH damage AS (SELECT [
    'Power outages that could last a few to several days.',
    'Near-total power loss is expected with outages that could last from several days to weeks.',
    'Electricity and water will be unavailable for several days to weeks after the storm passes.',
    'Catastrophic damage will occur; most of the area will be uninhabitable for weeks or months.',
    'Catastrophic damage will occur; most of the area will be uninhabitable for weeks or months.'])
SELECT storm_id, code AS state_code, state AS state_name, min(observed_at) AS arrived_at,
       max(wind_kt) AS peak_wind_kt, max(category) AS category,
       (FROM damage)[max(category)] AS brief_damage_description
FROM storm_track_points JOIN state_list ON code = storm_state_code
WHERE category IS NOT NULL
GROUP BY storm_id, code, state
