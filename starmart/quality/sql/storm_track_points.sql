-- uses: checked_storm_rows, wind_bands
WITH usable AS (
    SELECT *,
           try_cast(regexp_extract(trim(max_sustained_wind_kt, ' '), '^[+-]?[0-9]+$') AS INT)
               AS wind,
           try_cast(regexp_extract(trim(minimum_pressure_mbar, ' '), '^[+-]?[0-9]+$') AS INT)
               AS pressure
    FROM checked_storm_rows
    WHERE reasons = ''),
typed AS (
    SELECT trim(storm_id, ' ') AS storm_id,
           on_date + to_minutes(hhmm // 100 * 60 + hhmm % 100) AS observed_at,
           nullif(nullif(lower(trim(storm_name, ' ')), ''), 'unnamed') AS storm_name,
           nullif(trim(storm_type, ' '), '') AS storm_type,
           if(contains(latitude, 'S'), 0 - from_equator, from_equator) AS latitude,
           if(contains(longitude, 'W'), 0 - from_meridian, from_meridian) AS longitude,
           if(wind >= 0, wind, NULL) AS wind_kt,
           if(pressure >= 1, pressure, NULL) AS pressure_mbar,
           s.code AS storm_state_code
    FROM usable LEFT JOIN state_list s ON s.code = trim(usable.storm_state_code, ' '))
SELECT *,
       (SELECT max(category) FROM wind_bands WHERE storm_type = 'HU' AND wind_kt >= low) AS category
FROM typed
QUALIFY 1 = row_number() OVER (
    PARTITION BY storm_id, observed_at
    ORDER BY wind_kt DESC NULLS LAST, pressure_mbar DESC NULLS LAST, storm_name DESC NULLS LAST,
             storm_type DESC NULLS LAST, storm_state_code DESC NULLS LAST,
             latitude DESC, longitude DESC)
