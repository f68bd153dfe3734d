-- uses: storm_track_points, border_edges
WITH inside AS (
    SELECT storm_id, observed_at, state_code
    FROM storm_track_points
    JOIN border_edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
    WHERE longitude < x1 + (x2 - x1) * ((latitude - y1) / (y2 - y1))
    GROUP BY storm_id, observed_at, state_code, ring_no
    HAVING count(*) % 2 = 1),
compared AS (
    SELECT storm_state_code AS coded, min(state_code) AS actual
    FROM storm_track_points LEFT JOIN inside USING (storm_id, observed_at)
    GROUP BY storm_id, observed_at, storm_state_code)
SELECT coalesce(coded, actual) AS state_code,
       count(*) FILTER (coded = actual) AS confirmed_points,
       count(coded) - confirmed_points AS misplaced_points,
       count(*) - count(coded) AS uncoded_points
FROM compared
WHERE coded IS NOT NULL OR actual IS NOT NULL
GROUP BY 1
