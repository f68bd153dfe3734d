WITH readings AS (
    SELECT *,
           try_cast(regexp_extract(trim(storm_date, ' '), '^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}$')
                    AS DATE) AS on_date,
           try_cast(regexp_extract(trim(storm_time, ' '), '^[0-9]{4}$') AS INT) AS hhmm,
           try_cast(regexp_extract(trim(latitude, ' '), '^([0-9]+(\.[0-9]+)?)[NS]$', 1) AS DOUBLE)
               AS from_equator,
           try_cast(regexp_extract(trim(longitude, ' '), '^([0-9]+(\.[0-9]+)?)[EW]$', 1) AS DOUBLE)
               AS from_meridian
    FROM storm_tracks)
SELECT *,
       concat_ws(',',
           if(regexp_full_match(trim(storm_id, ' '), '[A-Z]{2}[0-9]{6}'), NULL, 'bad_id'),
           if(on_date IS NOT NULL, NULL, 'bad_date'),
           if(hhmm < 2400 AND hhmm % 100 < 60, NULL, 'bad_time'),
           if(from_equator <= 90, NULL, 'bad_latitude'),
           if(from_meridian <= 180, NULL, 'bad_longitude')) AS reasons
FROM readings
