SELECT * REPLACE (
           lower(storm_name) AS storm_name,
           try_cast(regexp_extract(associated_records, '^[+-]?[0-9]+$') AS INT)
               AS associated_records,
           try_cast(regexp_extract(max_sustained_wind_kt, '^[+-]?[0-9]+$') AS INT)
               AS max_sustained_wind_kt)
FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM storm_tracks)
