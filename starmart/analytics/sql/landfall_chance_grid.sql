-- uses: storm_track_points
WITH RECURSIVE placed AS (
    SELECT *, (2 * floor(latitude / 2))::INT AS y, (2 * floor(longitude / 2))::INT AS x
    FROM storm_track_points),
sea AS MATERIALIZED (
    SELECT y, x, lead(y) OVER track AS next_y, lead(x) OVER track AS next_x,
           lead(storm_state_code) OVER track IS NOT NULL AS lands
    FROM placed
    WINDOW track AS (PARTITION BY storm_id ORDER BY observed_at)
    QUALIFY storm_state_code IS NULL),
chances(step, y, x, point_count, chance) AS (
    SELECT 0, y, x, count(*), 0::DOUBLE FROM sea GROUP BY y, x
    UNION ALL
    SELECT own.step + 1, sea.y, sea.x, count(*), avg(if(lands, 1, coalesce(onward.chance, 0)))
    FROM sea
    JOIN chances own ON own.y = sea.y AND own.x = sea.x
    LEFT JOIN chances onward ON onward.y = next_y AND onward.x = next_x
    WHERE own.step < 20
    GROUP BY own.step, sea.y, sea.x)
SELECT y AS cell_latitude, x AS cell_longitude, point_count, chance AS landfall_chance
FROM chances
WHERE step = 20
