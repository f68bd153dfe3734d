-- uses: clean_storm_rows
WITH declared AS (
    SELECT storm_id, associated_records AS declared_records
    FROM clean_storm_rows
    WHERE associated_records IS NOT NULL
    GROUP BY storm_id, associated_records
    QUALIFY 1 = row_number() OVER (
        PARTITION BY storm_id ORDER BY count(*) DESC, associated_records)),
arrived AS (
    SELECT storm_id, count(*) AS row_count,
           count(DISTINCT [storm_date, storm_time]) AS distinct_times
    FROM clean_storm_rows
    WHERE storm_id IS NOT NULL
    GROUP BY storm_id)
SELECT storm_id, declared_records, row_count, distinct_times,
       CASE WHEN declared_records IS NULL THEN 'undeclared'
            WHEN distinct_times = declared_records THEN 'complete'
            WHEN distinct_times < declared_records THEN 'short'
            ELSE 'surplus' END AS status
FROM arrived LEFT JOIN declared USING (storm_id)
