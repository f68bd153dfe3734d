-- uses: storm_track_points
WITH legs AS (
    SELECT storm_id, lag(p) OVER (PARTITION BY storm_id ORDER BY observed_at) AS a, p AS b
    FROM storm_track_points p),
reports AS (
    SELECT *, a.observed_at::DATE + to_hours(6 * n) AS report_at,
           epoch(report_at - a.observed_at) / epoch(b.observed_at - a.observed_at) AS progress,
           b.longitude - a.longitude AS eastward,
           a.longitude + progress * (eastward - if(abs(eastward) > 180, 360 * sign(eastward), 0))
               AS reached
    FROM (SELECT *, unnest(range(9)) AS n FROM legs)
    WHERE b.observed_at <= a.observed_at + INTERVAL 24 HOURS)
SELECT storm_id, report_at AS observed_at,
       a.latitude + progress * (b.latitude - a.latitude) AS latitude,
       reached - if(abs(reached) > 180, 360 * sign(reached), 0) AS longitude,
       a.wind_kt + progress * (b.wind_kt - a.wind_kt) AS wind_kt
FROM reports
WHERE report_at > a.observed_at AND report_at < b.observed_at
