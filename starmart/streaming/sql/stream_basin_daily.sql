-- uses: usable_updates
SELECT substr(storm_id, 1, 2) AS basin, observed_at::DATE AS observed_on, count(*) AS report_count,
       count(DISTINCT storm_id) AS storm_count, max(wind_kt) AS max_wind_kt,
       count(*) FILTER (issued_at > observed_at + INTERVAL 48 HOURS) AS late_count
FROM usable_updates
WHERE change_type = 'upsert'
GROUP BY 1, 2
