-- uses: storms_severity_dim, classified_updates
WITH merged AS (
    SELECT max(severity_id) AS old_id, storm_id, storm_name, storm_year, category,
           max(max_sustained_wind_kt) AS max_sustained_wind_kt
    FROM (FROM storms_severity_dim
          UNION ALL
          SELECT NULL, storm_id, storm_name, year(observed_at)::INT, category, wind_kt::FLOAT
          FROM classified_updates
          WHERE change_type = 'upsert' AND storm_name IS NOT NULL)
    GROUP BY storm_id, storm_name, storm_year, category)
SELECT row_number() OVER (
           ORDER BY old_id NULLS LAST, storm_id, storm_name, storm_year, category NULLS FIRST) - 1
           AS severity_id,
       * EXCLUDE (old_id), old_id IS NULL AS is_new
FROM merged
