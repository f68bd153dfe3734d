-- uses: usable_updates
WITH reports AS (
    SELECT *, lag(observed_at) OVER (PARTITION BY storm_id ORDER BY observed_at) AS previous_at
    FROM usable_updates
    WHERE change_type = 'upsert' AND storm_type = 'HU' AND wind_kt >= 64),
spells AS (
    SELECT *, count(*) FILTER (observed_at > previous_at + INTERVAL 12 HOURS)
                  OVER (PARTITION BY storm_id ORDER BY observed_at) AS spell
    FROM reports)
SELECT storm_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS report_count, max(wind_kt) AS peak_wind_kt
FROM spells
GROUP BY storm_id, spell
