-- uses: storm_summary
WITH energy AS (
    SELECT storm_id, sum(wind_kt::HUGEINT * wind_kt) AS squares
    FROM storm_track_points
    WHERE minute(observed_at) = 0 AND hour(observed_at) IN (0, 6, 12, 18)
      AND storm_type IN ('TS', 'SS', 'HU') AND wind_kt >= 34
    GROUP BY storm_id)
SELECT basin, season, count(*) AS storm_count, count(storm_name) AS named_count,
       count(*) FILTER (peak_category >= 1) AS hurricane_count,
       count(*) FILTER (peak_category >= 3) AS major_count,
       count(*) FILTER (states_hit > 0) AS landfall_count,
       coalesce(sum(squares), 0)::DOUBLE / 10000 AS cyclone_energy
FROM storm_summary LEFT JOIN energy USING (storm_id)
GROUP BY basin, season
