-- uses: checked_storm_rows
SELECT storm_id, storm_date, storm_time, latitude, longitude, reasons
FROM checked_storm_rows
WHERE reasons <> ''
