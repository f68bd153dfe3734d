-- uses: storm_track_points
WITH ends AS (
    SELECT storm_id, storm_state_code, radians(latitude) AS y1, radians(longitude) AS x1,
           radians(lead(latitude) OVER track) AS y2, radians(lead(longitude) OVER track) AS x2,
           date_diff('minute', observed_at, lead(observed_at) OVER track) / 60 AS leg_hours
    FROM storm_track_points
    WINDOW track AS (PARTITION BY storm_id ORDER BY observed_at)),
legs AS (
    SELECT *,
           2 * 6371 * asin(least(1, sqrt(
               sin((y2 - y1) / 2) ^ 2 + cos(y1) * cos(y2) * sin((x2 - x1) / 2) ^ 2))) AS km
    FROM ends
    WHERE leg_hours IS NOT NULL)
SELECT storm_id, count(*) AS leg_count, sum(km) AS distance_km,
       sum(km) / sum(leg_hours) AS mean_speed_kmh, max(km / leg_hours) AS max_speed_kmh,
       coalesce(sum(leg_hours) FILTER (storm_state_code IS NOT NULL), 0) AS land_hours
FROM legs
GROUP BY storm_id
