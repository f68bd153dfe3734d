-- uses: track_points_upsert
WITH earlier AS (
    SELECT storm_id, count(*) AS points, max(wind_kt) AS wind,
           coalesce(max(category), 0) AS category
    FROM storm_track_points GROUP BY storm_id),
later AS (
    SELECT storm_id, count(*) AS points, max(wind_kt) AS wind,
           coalesce(max(category), 0) AS category
    FROM track_points_upsert GROUP BY storm_id)
SELECT storm_id,
       CASE WHEN e.points IS NULL THEN 'added'
            WHEN l.points IS NULL THEN 'removed'
            WHEN l.category > e.category THEN 'upgraded'
            WHEN l.category < e.category THEN 'downgraded'
            ELSE 'revised' END AS change_kind,
       coalesce(e.points, 0) AS points_before, coalesce(l.points, 0) AS points_after,
       e.wind AS wind_before, l.wind AS wind_after,
       e.category AS category_before, l.category AS category_after
FROM earlier e FULL JOIN later l USING (storm_id)
WHERE e.points IS DISTINCT FROM l.points OR e.wind IS DISTINCT FROM l.wind
   OR e.category IS DISTINCT FROM l.category
