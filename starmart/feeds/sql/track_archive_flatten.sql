WITH split AS (
    SELECT source_file, line_no,
           [nullif(trim(field, ' '), '') FOR field IN string_split(raw_line, ',')] AS f
    FROM track_archive_lines),
headed AS (
    SELECT *,
           last_value(if(regexp_full_match(f[1], '[A-Z]{2}[0-9]{6}'), f, NULL) IGNORE NULLS)
               OVER (PARTITION BY source_file ORDER BY line_no) AS h
    FROM split)
SELECT source_file, line_no, h[1] AS storm_id, h[2] AS storm_name, h[3] AS associated_records,
       concat_ws('-', substr(f[1], 1, 4), substr(f[1], 5, 2), substr(f[1], 7, 2)) AS storm_date,
       f[2] AS storm_time, f[3] AS rec_identifier, f[4] AS storm_type, f[5] AS latitude,
       f[6] AS longitude, f[7] AS max_sustained_wind_kt, f[8] AS minimum_pressure_mbar
FROM headed
WHERE regexp_full_match(f[1], '[0-9]{8}')
