-- uses: border_edges
WITH positions AS (
    SELECT DISTINCT update_id, latitude, longitude
    FROM track_updates
    WHERE isfinite(latitude) AND isfinite(longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
inside AS (
    SELECT update_id, state_code
    FROM positions JOIN border_edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
    WHERE longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)
    GROUP BY update_id, state_code, ring_no
    HAVING count(*) % 2 = 1),
lowest AS (SELECT update_id, min(state_code) AS storm_state_code FROM inside GROUP BY update_id)
SELECT update_id, latitude, longitude, storm_state_code, state AS state_name
FROM positions LEFT JOIN lowest USING (update_id) LEFT JOIN state_list ON code = storm_state_code
