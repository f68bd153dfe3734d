-- uses: storm_track_points
SELECT p.storm_id, p.observed_at, p.wind_kt, b.observed_at AS base_at, b.wind_kt AS base_wind_kt,
       p.wind_kt - b.wind_kt AS gain_kt, p.category
FROM storm_track_points p
JOIN storm_track_points b
  ON b.storm_id = p.storm_id AND b.observed_at < p.observed_at
 AND b.observed_at >= p.observed_at - INTERVAL 24 HOURS
WHERE p.wind_kt - b.wind_kt >= 30
QUALIFY 1 = row_number() OVER (
    PARTITION BY p.storm_id, p.observed_at ORDER BY b.wind_kt, b.observed_at DESC)
