-- uses: clean_storm_rows
SELECT * REPLACE (max_sustained_wind_kt::FLOAT AS max_sustained_wind_kt),
       try_cast(regexp_extract(trim(split_part(storm_date, '-', 1), ' '), '^[+-]?[0-9]+$') AS INT)
           AS storm_year,
       substr(storm_id, 3, 2) AS cyclone_num,
       substr(storm_id, 1, 2) AS basin
FROM clean_storm_rows
WHERE storm_name <> 'unnamed'
